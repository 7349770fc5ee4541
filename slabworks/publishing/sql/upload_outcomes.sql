WITH refusals AS (
    SELECT
        object_key,
        list(attempt) AS refused,
        coalesce(min(error_text) FILTER (attempt = 3), '') AS last_error
    FROM upload_errors
    GROUP BY object_key
),
keyed AS (
    SELECT DISTINCT *, 'images/' || crawl_id || '/' || (ordinal + 1) || '.jpg' AS object_key
    FROM listing_rows
)
SELECT
    *,
    'https://objects.example.com/slabs/' || object_key AS object_link,
    CASE
        WHEN refused IS NULL OR NOT list_contains(refused, 1) THEN 1
        WHEN NOT list_contains(refused, 2) THEN 2
        WHEN NOT list_contains(refused, 3) THEN 3
    END AS first_success,
    CASE
        WHEN image_link IS NOT NULL THEN 'kept'
        WHEN n_bytes IS NULL THEN 'no_image'
        WHEN first_success IS NULL THEN 'failed'
        ELSE 'uploaded'
    END AS outcome,
    CASE outcome WHEN 'uploaded' THEN first_success WHEN 'failed' THEN 3 ELSE 0 END AS attempts
FROM keyed
LEFT JOIN photo_digests USING (image_url)
LEFT JOIN refusals USING (object_key)
