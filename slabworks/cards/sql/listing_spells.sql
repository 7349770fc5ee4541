SELECT
    base_url,
    href,
    (row_number() OVER (PARTITION BY base_url, href ORDER BY n_missed))::INTEGER AS spell_no,
    min(started_at) AS first_seen,
    max(started_at) AS last_seen,
    count(*) AS n_crawls,
    last(next_started_at ORDER BY crawl_no) AS gone_at
FROM (
    SELECT
        *,
        crawl_no - row_number() OVER (PARTITION BY base_url, href ORDER BY crawl_no) AS n_missed
    FROM (SELECT DISTINCT crawl_id, href FROM raw_cards WHERE href IS NOT NULL)
    JOIN crawl_sequence USING (crawl_id)
)
GROUP BY base_url, href, n_missed
