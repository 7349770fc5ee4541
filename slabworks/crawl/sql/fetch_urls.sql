SELECT
    image_url,
    n_cards,
    status,
    CASE
        WHEN status IS NULL THEN 'error'
        WHEN n_bytes IS NULL THEN 'no_content'
        ELSE 'ok'
    END AS outcome,
    n_bytes,
    sha256
FROM (SELECT image_url, count(*) AS n_cards FROM distinct_cards WHERE image_url <> '' GROUP BY ALL)
LEFT JOIN latest_photo_fetches USING (image_url)
LEFT JOIN photo_digests USING (image_url)
