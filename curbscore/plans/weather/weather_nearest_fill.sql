-- uses: cities_within_ten_km
WITH donors AS (
    SELECT n.city, other AS donor, distance_km, marks AS weather_raw_score
    FROM cities_within_ten_km n JOIN located_cities d ON d.city = n.other
    WHERE d.fetched_at >= TIMESTAMP '2024-01-14 09:00:00'
    QUALIFY row_number() OVER (PARTITION BY n.city ORDER BY distance_km, other) = 1
)
SELECT city, donor, distance_km, weather_raw_score
FROM located_cities LEFT JOIN donors USING (city)
WHERE fetched_at < TIMESTAMP '2024-01-14 09:00:00'
