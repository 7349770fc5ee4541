WITH shown AS (
    SELECT *
    FROM (
        SELECT DISTINCT card_url, sha256
        FROM catalog_main
        JOIN catalog_images USING (id)
        JOIN photo_digests USING (image_url)
        WHERE card_url <> '' AND n_bytes > 0
    )
    QUALIFY count(*) OVER (PARTITION BY sha256) <= 30
)
SELECT DISTINCT own.card_url, other.card_url AS neighbour
FROM shown AS own
JOIN shown AS other ON own.sha256 = other.sha256 AND own.card_url <> other.card_url
