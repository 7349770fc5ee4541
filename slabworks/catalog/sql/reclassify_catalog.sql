SELECT
    id,
    kept.stone_type AS old_stone_type,
    ruled.stone_type AS new_stone_type,
    kept.color AS old_color,
    coalesce(ruled.color, kept.color) AS new_color
FROM catalog_main AS kept
LEFT JOIN name_labels AS ruled USING (name)
WHERE old_stone_type IS DISTINCT FROM new_stone_type OR old_color IS DISTINCT FROM new_color
