SELECT *, price / median_price AS ratio, if(ratio > 4, 'high', 'low') AS direction
FROM (
    SELECT
        card_url,
        coalesce(stone_type, '') AS stone_type,
        price,
        quantile_disc(price, 0.5) OVER (PARTITION BY coalesce(stone_type, '')) AS median_price
    FROM current_offers
    WHERE price > 0
)
WHERE ratio > 4 OR ratio < 0.25
