WITH words AS (
    SELECT DISTINCT name, is_typed, lower(word) AS word
    FROM (
        SELECT
            name,
            stone_type IS NOT NULL AS is_typed,
            unnest(regexp_extract_all(name, '\pL+')) AS word
        FROM (SELECT DISTINCT name FROM raw_cards)
        LEFT JOIN name_labels USING (name)
    )
),
counted AS (
    SELECT word, count(*) FILTER (NOT is_typed) AS n_untyped, count(*) FILTER (is_typed) AS n_typed
    FROM words
    GROUP BY word
)
SELECT
    word,
    (row_number() OVER (ORDER BY n_untyped DESC, word))::INTEGER AS word_rank,
    n_untyped,
    n_typed
FROM counted
WHERE n_untyped > n_typed
QUALIFY word_rank <= 100
