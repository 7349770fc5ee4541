WITH states AS (
    SELECT
        line_id,
        id,
        struct_pack(
            name, stone_type, color, price := if(isnan(price), NULL, price),
            card_url, site_name, date_received
        ) AS own
    FROM (SELECT DISTINCT * FROM load_rows UNION ALL BY NAME SELECT * FROM catalog_main)
),
compared AS (
    SELECT
        *,
        concat_ws(
            ',',
            if(own.name IS DISTINCT FROM earlier.name, 'name', NULL),
            if(own.stone_type IS DISTINCT FROM earlier.stone_type, 'stone_type', NULL),
            if(own.color IS DISTINCT FROM earlier.color, 'color', NULL),
            if(own.price IS DISTINCT FROM earlier.price, 'price', NULL),
            if(own.card_url IS DISTINCT FROM earlier.card_url, 'card_url', NULL),
            if(own.site_name IS DISTINCT FROM earlier.site_name, 'site_name', NULL),
            if(own.date_received <> earlier.date_received, 'date_received', NULL)
        ) AS differing
    FROM (
        SELECT *, lag(own) OVER (PARTITION BY id ORDER BY line_id NULLS FIRST) AS earlier
        FROM states
    )
)
SELECT
    line_id,
    id,
    CASE
        WHEN earlier IS NULL THEN 'insert'
        WHEN differing = '' THEN 'unchanged'
        ELSE 'update'
    END AS action,
    if(earlier IS NULL, '', differing) AS changed_columns,
    coalesce(own.date_received < earlier.date_received, false) AS is_stale
FROM compared
WHERE line_id IS NOT NULL
