SELECT
    *,
    row_number() OVER listing AS crawl_no,
    lag(crawl_id) OVER listing AS prev_crawl_id,
    lead(started_at) OVER listing AS next_started_at
FROM crawls
WHERE crawl_id IN (SELECT crawl_id FROM raw_cards)
WINDOW listing AS (PARTITION BY base_url ORDER BY started_at, crawl_id)
