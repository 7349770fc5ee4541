WITH broken AS (
    SELECT id, image_url, image_link, problem, object_key
    FROM catalog_images
    JOIN store_reconciliation ON image_link = 'https://objects.example.com/slabs/' || object_key
    UNION ALL
    SELECT id, image_url, image_link, 'no_link', 'images/' || id || '.jpg'
    FROM catalog_images
    WHERE image_link IS NULL AND image_url <> ''
),
written AS (
    SELECT object_key, arg_min(n_bytes, id) AS n_bytes, arg_min(sha256, id) AS sha256
    FROM broken
    JOIN photo_digests USING (image_url)
    WHERE n_bytes > 0
    GROUP BY object_key
)
SELECT
    id,
    problem,
    object_key,
    if(n_bytes IS NULL, 'no_photo', 'repaired') AS outcome,
    if(n_bytes IS NULL, image_link, 'https://objects.example.com/slabs/' || object_key) image_link,
    n_bytes,
    sha256
FROM broken
LEFT JOIN written USING (object_key)
