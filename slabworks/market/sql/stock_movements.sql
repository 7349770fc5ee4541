SELECT
    coalesce(site_name, '') AS site_name,
    date_trunc('month', date_received)::DATE AS month_start,
    count(*) AS n_steps,
    sum(greatest(earlier - availability, 0)) AS sold_area,
    sum(greatest(availability - earlier, 0)) AS restocked_area,
    count(*) FILTER (earlier > 0 AND availability = 0) AS n_sold_out
FROM (
    SELECT *, lag(availability) OVER (PARTITION BY card_url ORDER BY date_received) AS earlier
    FROM sightings
    WHERE availability IS NOT NULL
)
WHERE earlier IS NOT NULL
GROUP BY 1, 2
