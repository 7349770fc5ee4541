SELECT
    crawl_id, ordinal, href, coalesce(name, '') AS name, stone_type, color,
    availability, thickness, thickness_deviation, price
FROM dedup_first
JOIN classify_names USING (crawl_id, ordinal)
JOIN parse_price_stock USING (crawl_id, ordinal)
JOIN parse_thickness USING (crawl_id, ordinal)
