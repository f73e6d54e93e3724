-- uses: usable_counts, city_readings
SELECT c.*, count(marks) AS readings, avg(marks) AS mean_marks, max(rainfall_mm) AS max_rainfall_mm
FROM usable_counts c
LEFT JOIN city_readings r
    ON r.city = c.city AND fetched_at >= hour_start AND fetched_at < hour_start + INTERVAL 1 HOUR
GROUP BY ALL
