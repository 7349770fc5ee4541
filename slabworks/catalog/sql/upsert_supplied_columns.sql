SELECT
    id,
    CASE
        WHEN line.id IS NULL THEN 'untouched'
        WHEN kept.id IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS action,
    kept.name,
    kept.stone_type,
    kept.color,
    if(line.id IS NULL, kept.price, line.price) AS price,
    kept.card_url,
    kept.site_name,
    if(line.id IS NULL, kept.date_received, line.date_received) AS date_received
FROM catalog_main AS kept
FULL JOIN winning_lines AS line USING (id)
