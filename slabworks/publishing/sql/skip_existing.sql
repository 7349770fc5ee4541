SELECT
    crawl_id,
    ordinal,
    if(is_reused, 'reused', outcome) AS outcome,
    if(is_reused OR outcome = 'uploaded', object_link, image_link) AS image_link,
    if(is_reused, 0, attempts) AS attempts
FROM (
    SELECT *, attempts > 0 AND object_key IN (SELECT object_key FROM stored_objects) AS is_reused
    FROM upload_outcomes
)
