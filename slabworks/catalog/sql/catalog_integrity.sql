SELECT
    id,
    catalog_images.id IS NOT NULL AS in_images,
    catalog_main.id IS NOT NULL AS in_main,
    catalog_details.id IS NOT NULL AS in_details,
    card_url,
    date_received
FROM catalog_images
FULL JOIN catalog_main USING (id)
FULL JOIN catalog_details USING (id)
WHERE NOT (in_images AND in_main AND in_details)
