SELECT
    sha256,
    n_bytes,
    count(*) AS n_urls,
    min(image_url) AS first_url,
    n_bytes * (count(*) - 1) AS bytes_saved
FROM photo_digests
WHERE n_bytes > 0
GROUP BY sha256, n_bytes
HAVING count(*) > 1
