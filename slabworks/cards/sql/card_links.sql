SELECT
    crawl_id,
    ordinal,
    card_url,
    if(card_url = '', NULL, substr(card_url, start, greatest(stop - start, 0))) AS site_name
FROM (
    SELECT
        crawl_id,
        ordinal,
        coalesce(origin || href, '') AS card_url,
        if(contains(card_url, 'www.'), strpos(card_url, 'www.') + 4, 4) AS start,
        strpos(card_url, '.com') AS stop
    FROM distinct_cards
    JOIN crawls USING (crawl_id)
)
