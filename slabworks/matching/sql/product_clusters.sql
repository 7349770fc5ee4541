WITH RECURSIVE smallest(card_url, cluster_url) USING KEY (card_url) AS (
    SELECT DISTINCT card_url, card_url FROM catalog_main WHERE card_url <> ''
    UNION ALL
    SELECT neighbour, min(offered.cluster_url)
    FROM smallest AS offered
    JOIN photo_neighbours USING (card_url)
    JOIN recurring.smallest AS known ON known.card_url = neighbour
    WHERE offered.cluster_url < known.cluster_url
    GROUP BY neighbour
)
SELECT *, count(*) OVER (PARTITION BY cluster_url) AS cluster_size FROM smallest
