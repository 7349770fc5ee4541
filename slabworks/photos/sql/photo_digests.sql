SELECT image_url, octet_length(image_bytes) AS n_bytes, sha256(image_bytes) AS sha256
FROM latest_photo_fetches
WHERE status = 200 AND image_bytes IS NOT NULL AND image_url <> ''
