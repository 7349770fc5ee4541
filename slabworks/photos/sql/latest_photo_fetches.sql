SELECT *
FROM image_blobs
QUALIFY row_number() OVER (PARTITION BY image_url ORDER BY fetch_id DESC) = 1
