SELECT DISTINCT
    nullif(crawl_id, '') AS crawl_id,
    ordinal,
    date_received,
    nullif(site_name, '') AS site_name,
    nullif(name, '') AS name,
    nullif(stone_type, '') AS stone_type,
    nullif(color, '') AS color,
    if(isnan(availability), NULL, availability) AS availability,
    if(isnan(thickness), NULL, thickness) AS thickness,
    if(isnan(thickness_deviation), NULL, thickness_deviation) AS thickness_deviation,
    if(isnan(price), NULL, price) AS price,
    nullif(card_url, '') AS card_url,
    nullif(image_url, '') AS image_url,
    nullif(image_link, '') AS image_link
FROM listing_rows
