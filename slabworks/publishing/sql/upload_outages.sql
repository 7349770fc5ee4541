WITH gaps AS (
    SELECT *, date_diff('minute', lag(failed_at) OVER (ORDER BY failed_at), failed_at) AS gap
    FROM (SELECT DISTINCT * FROM upload_errors)
)
SELECT
    min(failed_at) AS started_at,
    max(failed_at) AS ended_at,
    count(*) AS n_refusals,
    count(DISTINCT object_key) AS n_objects
FROM (SELECT *, count(*) FILTER (gap > 10) OVER (ORDER BY failed_at) AS stretch FROM gaps)
GROUP BY stretch
HAVING n_objects >= 10
