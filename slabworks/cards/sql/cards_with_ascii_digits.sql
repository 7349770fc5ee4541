-- Unicode lists the decimal digits of each script in a run from 0 to 9.
WITH digits AS (
    SELECT
        string_agg(chr(code::INTEGER), '' ORDER BY code) AS written,
        repeat('0123456789', count(*) // 10) AS plain
    FROM (SELECT unnest(range(48, 55296) || range(57344, 131072)) AS code)
    WHERE regexp_matches(chr(code::INTEGER), '\p{Nd}')
),
texts AS (
    SELECT raw, translate(raw, (SELECT written FROM digits), (SELECT plain FROM digits)) AS plain
    FROM (SELECT DISTINCT unnest([price_raw, stock_raw, thickness_raw]) AS raw FROM raw_cards)
)
SELECT card.*, p.plain AS price_text, s.plain AS stock_text, t.plain AS thickness_text
FROM distinct_cards AS card
LEFT JOIN texts AS p ON p.raw = price_raw
LEFT JOIN texts AS s ON s.raw = stock_raw
LEFT JOIN texts AS t ON t.raw = thickness_raw
