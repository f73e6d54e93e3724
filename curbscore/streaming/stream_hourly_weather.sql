-- uses: city_readings
SELECT city, date_trunc('hour', fetched_at) AS hour_start, count(*) AS readings,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature,
    max(rainfall_mm) AS max_rainfall_mm, avg(marks) AS mean_marks
FROM city_readings
GROUP BY ALL
