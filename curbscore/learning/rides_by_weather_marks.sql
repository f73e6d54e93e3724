-- uses: usable_counts, readings_by_instant
SELECT temp_marks, rain_marks, count(*) AS counts, count(DISTINCT c.city) AS cities,
    avg(rides) AS mean_rides
FROM usable_counts c ASOF JOIN readings_by_instant r ON c.city = r.city AND hour_start >= fetched_at
WHERE fetched_at >= hour_start - INTERVAL 3 HOUR
GROUP BY temp_marks, rain_marks
