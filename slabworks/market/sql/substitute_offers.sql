WITH offers AS (
    SELECT *
    FROM current_offers
    WHERE price > 0 AND thickness > 0 AND stone_type <> '' AND color <> '' AND site_name <> ''
)
SELECT
    own.card_url,
    own.price,
    count(rival.card_url) AS n_rivals,
    first(rival.card_url ORDER BY rival.price DESC, rival.card_url) AS rival_url,
    max(rival.price) AS rival_price
FROM offers AS own
LEFT JOIN offers AS rival
    ON rival.stone_type = own.stone_type
    AND rival.color = own.color
    AND rival.site_name <> own.site_name
    AND abs(rival.thickness - own.thickness) <= 2
    AND rival.price < own.price
GROUP BY own.card_url, own.price
