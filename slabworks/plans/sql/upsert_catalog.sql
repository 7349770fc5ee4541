SELECT
    id, 3 AS n_tables, date_received, site_name, name, stone_type, color,
    availability, thickness, thickness_deviation, price, card_url, image_url, image_link
FROM winning_lines
UNION ALL BY NAME
SELECT *, list_count([catalog_images.id, catalog_main.id, catalog_details.id])::INTEGER AS n_tables
FROM catalog_images
FULL JOIN catalog_main USING (id)
FULL JOIN catalog_details USING (id)
WHERE id NOT IN (SELECT id FROM load_rows)
