SELECT
    crawl_id,
    ordinal,
    card_url,
    date_received,
    price,
    lag(price) OVER history AS prev_price,
    lag(date_received) OVER history AS prev_date_received
FROM (SELECT DISTINCT * FROM listing_rows)
WHERE card_url <> '' AND price > 0 AND isfinite(price)
WINDOW history AS (PARTITION BY card_url ORDER BY date_received, crawl_id, ordinal)
QUALIFY price < prev_price
