SELECT
    crawl_id,
    ordinal,
    CASE
        WHEN attempts = 0 THEN outcome
        WHEN stored_at IS NOT NULL THEN 'reused'
        ELSE 'pending'
    END AS route,
    if(attempts > 0, object_key, NULL) AS object_key,
    if(attempts > 0, object_link, image_link) AS image_link,
    if(route = 'pending', n_bytes, 0) AS bytes_to_send
FROM upload_outcomes
LEFT JOIN stored_objects USING (object_key)
