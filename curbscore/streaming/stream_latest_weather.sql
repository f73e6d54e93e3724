-- uses: latest_readings
SELECT city, response_id, fetched_at, temperature, temp_marks, rainfall_mm, rain_marks
FROM latest_readings
