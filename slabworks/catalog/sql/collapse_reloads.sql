SELECT
    id AS removed_id,
    first(id) OVER copies AS kept_id,
    card_url,
    date_received
FROM (
    SELECT
        *,
        (id IN (SELECT id FROM catalog_images))::INTEGER
            + (id IN (SELECT id FROM catalog_details))::INTEGER AS n_tables
    FROM catalog_main
)
WHERE card_url <> ''
WINDOW copies AS (PARTITION BY card_url, date_received ORDER BY n_tables DESC, id DESC)
QUALIFY removed_id <> kept_id
