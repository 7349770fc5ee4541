SELECT *
FROM sightings
QUALIFY row_number() OVER (PARTITION BY card_url ORDER BY date_received DESC) = 1
