SELECT
    stone_type,
    color,
    thickness,
    (row_number() OVER kind)::INTEGER AS price_rank,
    card_url,
    price,
    availability
FROM current_offers
WHERE price > 0 AND availability > 0 AND thickness > 0 AND stone_type <> '' AND color <> ''
WINDOW kind AS (
    PARTITION BY stone_type, color, thickness ORDER BY price, availability DESC, card_url
)
QUALIFY price_rank <= 5
