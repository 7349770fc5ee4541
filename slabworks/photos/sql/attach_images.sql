SELECT crawl_id, ordinal, coalesce(image_url, '') AS image_url, n_bytes, sha256 AS image_sha256
FROM distinct_cards
LEFT JOIN photo_digests USING (image_url)
