WITH RECURSIVE reached(card_url, stone_type, source_url, hops) USING KEY (card_url) AS (
    SELECT card_url, stone_type, card_url, 0 FROM current_offers WHERE stone_type <> ''
    UNION ALL
    SELECT neighbour, arg_min(stone_type, source_url), min(source_url), min(hops) + 1
    FROM reached
    JOIN photo_neighbours USING (card_url)
    WHERE neighbour NOT IN (SELECT card_url FROM recurring.reached)
    GROUP BY neighbour
)
SELECT *
FROM (SELECT card_url FROM current_offers WHERE coalesce(stone_type, '') = '')
LEFT JOIN reached USING (card_url)
