WITH crawled AS (
    SELECT
        date_received,
        nullif(site_name, '') AS site_name,
        nullif(name, '') AS name,
        nullif(stone_type, '') AS stone_type,
        nullif(color, '') AS color,
        availability, thickness, thickness_deviation, price, card_url,
        nullif(image_url, '') AS image_url,
        nullif(image_link, '') AS image_link
    FROM listing_rows
    WHERE card_url <> ''
    QUALIFY row_number() OVER (
        PARTITION BY card_url ORDER BY date_received DESC, crawl_id DESC, ordinal
    ) = 1
)
SELECT
    CASE count(*) OVER (PARTITION BY card_url)
        WHEN 1 THEN if(is_crawled, 'inserted', 'untouched')
        ELSE if(is_crawled, 'updated', 'stale')
    END AS action,
    * EXCLUDE (is_crawled)
FROM (
    SELECT false AS is_crawled, * EXCLUDE (id) FROM current_offers
    UNION ALL
    SELECT true, * FROM crawled
)
QUALIFY row_number() OVER (PARTITION BY card_url ORDER BY date_received DESC, is_crawled) = 1
