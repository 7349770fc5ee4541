SELECT
    id, date_received, site_name, name, stone_type, color,
    if(isfinite(availability), availability, NULL) AS availability,
    if(isfinite(thickness), thickness, NULL) AS thickness,
    if(isfinite(thickness_deviation), thickness_deviation, NULL) AS thickness_deviation,
    if(isfinite(price), price, NULL) AS price,
    card_url, image_url, image_link
FROM catalog_main
LEFT JOIN catalog_details USING (id)
LEFT JOIN catalog_images USING (id)
WHERE card_url <> ''
QUALIFY row_number() OVER (PARTITION BY card_url, date_received ORDER BY id DESC) = 1
