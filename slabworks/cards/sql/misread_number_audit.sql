SELECT
    crawl_id,
    ordinal,
    field,
    raw_text,
    parsed,
    try_cast(
        replace(regexp_extract(plain, '\d+(,\d{3})*(\.\d+)?'), ',', '') AS DOUBLE
    ) AS first_number
FROM (
    SELECT
        crawl_id,
        ordinal,
        unnest(['price', 'stock']) AS field,
        unnest([price_raw, stock_raw]) AS raw_text,
        unnest([price_text, stock_text]) AS plain,
        unnest([price, availability]) AS parsed
    FROM cards_with_ascii_digits
    JOIN parse_price_stock USING (crawl_id, ordinal)
)
WHERE parsed <> first_number
