WITH months AS (
    SELECT
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM (SELECT date_trunc('month', date_received)::TIMESTAMP AS month_start FROM sightings)
),
on_offer AS (
    SELECT *
    FROM months
    JOIN sightings ON date_diff('month', date_received, month_start) BETWEEN 0 AND 2
    QUALIFY row_number() OVER (PARTITION BY month_start, card_url ORDER BY date_received DESC) = 1
)
SELECT
    last_day(month_start) AS month_end,
    coalesce(stone_type, '') AS stone_type,
    count(*) AS n_products,
    sum(if(availability > 0, availability, 0)) AS stock_area,
    sum(if(availability > 0 AND price > 0, availability * price, 0)) AS stock_value
FROM on_offer
GROUP BY 1, 2
