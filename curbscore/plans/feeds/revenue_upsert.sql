-- uses: revenue_snapshot, newest_lines
SELECT coalesce(s.city, c.city) AS city,
    if(c.city IS NULL, delivery, texts[1]::BIGINT) AS revenue_delivery_apps,
    if(c.city IS NULL, rides, texts[2]::BIGINT) AS revenue_ride_sharing,
    file_id,
    CASE
        WHEN s.city IS NULL THEN 'inserted'
        WHEN revenue_delivery_apps IS DISTINCT FROM delivery
            OR revenue_ride_sharing IS DISTINCT FROM rides THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM revenue_snapshot s
FULL JOIN (FROM newest_lines WHERE feed = 'third_parties') c ON s.city = c.city
