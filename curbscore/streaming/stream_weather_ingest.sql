-- uses: weather_readings, weather_rejects
SELECT response_id, d.city, accepted, g.temperature, g.rainfall_mm, temp_marks, rain_marks, reason
FROM decoded_responses d
LEFT JOIN weather_readings g USING (response_id)
LEFT JOIN weather_rejects USING (response_id)
