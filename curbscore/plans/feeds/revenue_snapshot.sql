SELECT city, revenue_delivery_apps AS delivery, revenue_ride_sharing AS rides
FROM (SELECT * REPLACE (lower(trim(city, ' ')) AS city) FROM third_parties)
WHERE city <> ''
QUALIFY row_number() OVER (
    PARTITION BY city ORDER BY delivery DESC NULLS LAST, rides DESC NULLS LAST
) = 1
