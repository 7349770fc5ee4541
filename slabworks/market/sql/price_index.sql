WITH monthly AS (
    SELECT *, date_trunc('month', date_received)::DATE AS month_start
    FROM sightings
    WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY card_url, month_start ORDER BY date_received DESC) = 1
),
links AS (
    SELECT
        coalesce(later.stone_type, '') AS stone_type,
        later.month_start,
        count(*) AS n_matched,
        geomean(later.price / earlier.price) AS link_ratio
    FROM monthly AS later
    JOIN monthly AS earlier
        ON later.card_url = earlier.card_url
        AND later.month_start = earlier.month_start + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT
    *,
    100 * product(link_ratio) OVER (PARTITION BY stone_type ORDER BY month_start) AS index_value
FROM links
