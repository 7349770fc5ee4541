SELECT
    lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host,
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS n_fetches,
    count(*) FILTER (status = 200) AS n_ok,
    count(*) FILTER (status IN (403, 429)) AS n_blocked,
    count(*) FILTER (status IS NULL) AS n_errors,
    count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT * EXCLUDE (html) FROM listing_pages)
GROUP BY ALL
