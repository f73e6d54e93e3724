-- uses: city_readings
SELECT *, mean_marks / sum(mean_marks) OVER (PARTITION BY day) * 100 AS weather_pct
FROM (
    SELECT fetched_at::DATE AS day, city, count(*) AS readings, avg(marks) AS mean_marks
    FROM city_readings
    GROUP BY ALL
)
