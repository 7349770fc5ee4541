SELECT
    object_key,
    if(outcome = 'uploaded', object_link, NULL) AS image_link,
    attempts,
    if(outcome = 'failed', last_error, NULL) AS error_text,
    if(outcome = 'uploaded', n_bytes, NULL) AS n_bytes,
    if(outcome = 'uploaded', sha256, NULL) AS sha256
FROM upload_outcomes
WHERE attempts > 0
