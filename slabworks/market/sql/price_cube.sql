SELECT
    grouping(site, stone, tone)::INTEGER AS rolled_up,
    coalesce(site, '*') AS site_name,
    coalesce(stone, '*') AS stone_type,
    coalesce(tone, '*') AS color,
    count(*) AS n_offers,
    count(*) FILTER (price > 0) AS n_priced,
    min(price) FILTER (price > 0) AS min_price,
    median(price) FILTER (price > 0) AS median_price,
    max(price) FILTER (price > 0) AS max_price,
    sum(if(availability > 0, availability, 0)) AS total_stock
FROM (
    SELECT
        coalesce(site_name, '') AS site,
        coalesce(stone_type, '') AS stone,
        coalesce(color, '') AS tone,
        price,
        availability
    FROM current_offers
)
GROUP BY CUBE (site, stone, tone)
HAVING count(*) > 0
