SELECT
    crawl_id,
    ordinal,
    CASE WHEN is_sound THEN first_value END AS thickness,
    CASE WHEN is_sound THEN second_value END AS thickness_deviation
FROM (
    SELECT
        crawl_id,
        ordinal,
        try_cast(regexp_extract(replace(pieces[1], 'mm', ''), form, 1) AS DOUBLE) AS first_value,
        try_cast(
            regexp_extract(replace(replace(pieces[2], 'mm)', ''), '±', ''), form, 1) AS DOUBLE
        ) AS second_value,
        (pieces[1] = '' OR first_value IS NOT NULL)
            AND (len(pieces) = 1 OR second_value IS NOT NULL) AS is_sound
    FROM (
        SELECT
            *,
            string_split(replace(coalesce(thickness_text, ''), 'Thickness：', ''), '(') AS pieces,
            '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$' AS form
        FROM cards_with_ascii_digits
    )
)
