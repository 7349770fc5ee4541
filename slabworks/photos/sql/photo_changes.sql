WITH earliest AS (
    SELECT image_url, fetched_at AS first_fetched_at, sha256(image_bytes) AS first_sha256
    FROM image_blobs
    WHERE status = 200 AND image_bytes IS NOT NULL AND image_url <> ''
    QUALIFY row_number() OVER (PARTITION BY image_url ORDER BY fetch_id) = 1
)
SELECT
    image_url,
    if(sha256 IS NULL, 'withdrawn', 'replaced') AS change,
    first_fetched_at,
    first_sha256,
    fetched_at AS last_fetched_at,
    status AS last_status,
    sha256 AS last_sha256
FROM earliest
JOIN latest_photo_fetches USING (image_url)
LEFT JOIN photo_digests USING (image_url)
WHERE first_sha256 IS DISTINCT FROM sha256
