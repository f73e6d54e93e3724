-- uses: city_readings
SELECT r.*, lat, lon
FROM city_readings r JOIN decoded_responses USING (response_id)
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
QUALIFY row_number() OVER (PARTITION BY r.city ORDER BY r.fetched_at DESC, response_id DESC) = 1
