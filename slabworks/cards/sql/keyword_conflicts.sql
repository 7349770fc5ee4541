SELECT kind, winner, keyword AS loser, count(*) AS n_cards, count(DISTINCT name) AS n_names
FROM (
    SELECT *, first(keyword) OVER (PARTITION BY name, kind ORDER BY priority) AS winner
    FROM keyword_hits
)
JOIN distinct_cards USING (name)
WHERE keyword <> winner
GROUP BY ALL
