SELECT DISTINCT * FROM raw_cards
