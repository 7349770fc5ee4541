SELECT
    name,
    arg_min(label, priority) FILTER (kind = 'stone_type') AS stone_type,
    arg_min(label, priority) FILTER (kind = 'color') AS color
FROM keyword_hits
GROUP BY name
