SELECT
    crawl_id, ordinal, href, name, stock_raw, thickness_raw, price_raw, image_url,
    count(*) OVER (PARTITION BY crawl_id, href) AS n_cards
FROM distinct_cards
QUALIFY row_number() OVER (PARTITION BY crawl_id, href ORDER BY ordinal) = 1
