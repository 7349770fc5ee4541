SELECT
    card_url,
    min(date_received) AS valid_from,
    lead(valid_from) OVER (PARTITION BY card_url ORDER BY valid_from) AS valid_to,
    price,
    count(*) AS n_sightings
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY card_url ORDER BY date_received)
            - row_number() OVER (PARTITION BY card_url, price ORDER BY date_received) AS n_others
    FROM sightings
)
GROUP BY card_url, price, n_others
