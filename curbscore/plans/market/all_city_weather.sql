-- uses: all_city_dimension, latest_readings
SELECT city, fetched_at, temperature, rainfall_mm, marks AS weather_raw_score,
    marks / sum(marks) OVER () * 100 AS weather_pct
FROM latest_readings SEMI JOIN all_city_dimension USING (city)
