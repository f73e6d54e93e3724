-- uses: feed_rows, first_listings, city_readings
SELECT city,
    bool_or(feed = 'population') AS in_population,
    bool_or(feed = 'weather') AS in_weather,
    bool_or(feed = 'tourism_cities') AS in_tourism,
    bool_or(feed = 'movements') AS in_movements,
    bool_or(feed = 'poi') AS in_poi,
    bool_or(feed = 'safety') AS in_safety,
    bool_or(feed = 'third_parties') AS in_third_parties,
    count(DISTINCT feed) AS source_count
FROM (
    SELECT city, feed FROM feed_rows WHERE city IS NOT NULL
    UNION SELECT city, 'population' FROM first_listings
    UNION SELECT city, 'weather' FROM city_readings
)
GROUP BY city
