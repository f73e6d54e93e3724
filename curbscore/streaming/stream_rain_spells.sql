-- uses: city_readings
WITH rainy AS (
    SELECT *,
        fetched_at > lag(fetched_at) OVER (PARTITION BY city ORDER BY fetched_at) + INTERVAL 3 HOUR
            AS after_pause
    FROM city_readings
    WHERE rainfall_mm > 0
)
SELECT city, min(fetched_at) AS spell_start, max(fetched_at) AS spell_end, count(*) AS readings,
    max(rainfall_mm) AS max_rainfall_mm
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY city ORDER BY fetched_at) AS spell
    FROM rainy
)
GROUP BY city, spell
