SELECT
    crawl_id,
    count(*) AS n_total,
    count(*) FILTER (outcome = 'uploaded') AS n_uploaded,
    count(*) FILTER (outcome = 'kept') AS n_kept,
    count(*) FILTER (outcome = 'no_image') AS n_no_image,
    count(*) FILTER (outcome = 'failed') AS n_failed,
    sum(attempts)::BIGINT AS n_attempts,
    count(*) FILTER (attempts > 1) AS n_retried,
    sum(if(outcome = 'uploaded', n_bytes, 0))::BIGINT AS bytes_uploaded
FROM upload_outcomes
GROUP BY crawl_id
