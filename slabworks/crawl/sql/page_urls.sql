SELECT
    crawl_id,
    page_no::INTEGER AS page_no,
    if(page_no = 1, base_url, base_url || '/' || page_no) AS url
FROM (SELECT *, unnest(generate_series(1, max_pages)) AS page_no FROM crawls)
