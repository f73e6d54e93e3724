-- uses: city_readings
SELECT * FROM city_readings
QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, response_id DESC) = 1
