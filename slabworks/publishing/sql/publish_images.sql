SELECT
    crawl_id, ordinal, date_received, site_name, name, stone_type, color,
    availability, thickness, thickness_deviation, price, card_url, image_url,
    if(outcome = 'uploaded', object_link, image_link) AS image_link,
    outcome,
    attempts
FROM upload_outcomes
