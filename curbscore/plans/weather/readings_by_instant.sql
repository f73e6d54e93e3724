-- uses: city_readings
SELECT * FROM city_readings
QUALIFY row_number() OVER (PARTITION BY city, fetched_at ORDER BY response_id DESC) = 1
