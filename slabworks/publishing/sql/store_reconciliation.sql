WITH links AS (
    SELECT
        substr(image_link, length('https://objects.example.com/slabs/') + 1) AS object_key,
        count(*) AS n
    FROM catalog_images
    WHERE starts_with(image_link, 'https://objects.example.com/slabs/')
    GROUP BY ALL
)
SELECT
    object_key,
    CASE
        WHEN stored_at IS NULL THEN 'missing'
        WHEN n IS NULL THEN 'unlinked'
        WHEN size_bytes = 0 THEN 'empty'
    END AS problem,
    coalesce(n, 0) AS n_links,
    size_bytes
FROM links
FULL JOIN stored_objects USING (object_key)
WHERE problem IS NOT NULL
