WITH words AS (
    SELECT DISTINCT name, lower(word) AS word
    FROM (SELECT name, unnest(regexp_extract_all(name, '[\pL\p{Nd}]+')) AS word FROM catalog_main)
),
uses AS (
    SELECT name, len(word_set) AS n_words, unnest(word_set) AS word
    FROM (
        SELECT min(name) AS name, word_set
        FROM (SELECT name, list(word ORDER BY word) AS word_set FROM words GROUP BY name)
        GROUP BY word_set
    )
)
SELECT
    a.name AS name_a,
    b.name AS name_b,
    count(*) / (a.n_words + b.n_words - count(*)) AS similarity
FROM uses AS a
JOIN uses AS b ON a.word = b.word AND a.name < b.name
GROUP BY a.name, b.name, a.n_words, b.n_words
HAVING 5 * count(*) >= 4 * (a.n_words + b.n_words - count(*))
