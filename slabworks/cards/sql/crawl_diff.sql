WITH products AS (
    SELECT crawl_id AS seen_in, href, price, availability
    FROM dedup_first
    JOIN parse_price_stock USING (crawl_id, ordinal)
    WHERE href IS NOT NULL
),
pairs AS (SELECT crawl_id, prev_crawl_id FROM crawl_sequence WHERE crawl_no > 1),
earlier AS (SELECT * FROM pairs JOIN products ON seen_in = prev_crawl_id),
later AS (SELECT * FROM pairs JOIN products ON seen_in = crawl_id)
SELECT
    crawl_id,
    href,
    prev_crawl_id,
    CASE
        WHEN earlier.seen_in IS NULL THEN 'added'
        WHEN later.seen_in IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change,
    earlier.price AS old_price,
    later.price AS new_price,
    earlier.availability AS old_availability,
    later.availability AS new_availability
FROM earlier
FULL JOIN later USING (crawl_id, prev_crawl_id, href)
WHERE change <> 'changed'
    OR old_price IS DISTINCT FROM new_price
    OR old_availability IS DISTINCT FROM new_availability
