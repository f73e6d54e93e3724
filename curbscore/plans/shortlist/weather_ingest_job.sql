-- uses: city_shortlist, latest_readings
SELECT city, temperature, temp_marks, rainfall_mm, rain_marks
FROM latest_readings SEMI JOIN city_shortlist USING (city)
