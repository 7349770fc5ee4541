SELECT crawl_id, ordinal, coalesce(stone_type, '') AS stone_type, coalesce(color, '') AS color
FROM distinct_cards
LEFT JOIN name_labels USING (name)
