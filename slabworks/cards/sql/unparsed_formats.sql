SELECT
    field,
    regexp_replace(raw_text, '\p{Nd}+', '9', 'g') AS shape,
    count(*) AS n_cards,
    count(DISTINCT crawl_id) AS n_crawls,
    min(raw_text) AS example
FROM (
    SELECT
        crawl_id,
        unnest(['price', 'stock', 'thickness']) AS field,
        unnest([price_raw, stock_raw, thickness_raw]) AS raw_text,
        unnest([price, availability, coalesce(thickness, thickness_deviation)]) AS parsed
    FROM distinct_cards
    JOIN parse_price_stock USING (crawl_id, ordinal)
    JOIN parse_thickness USING (crawl_id, ordinal)
)
WHERE raw_text <> '' AND parsed IS NULL
GROUP BY ALL
