SELECT
    crawl_id,
    ordinal,
    try_cast(regexp_replace(price_text, no_digit, '', 'g') AS DOUBLE) AS price,
    try_cast(regexp_replace(stock_text, no_digit, '', 'g') AS DOUBLE) AS availability
FROM (SELECT *, '[^0-9.¹²³⁰⁴-⁹₀-₉⓪①-⑨⑴-⑼⒈-⒐⓵-⓽⓿❶-❾➀-➈➊-➒]' AS no_digit FROM cards_with_ascii_digits)
