-- uses: city_readings
WITH gaps AS (
    SELECT city, lag(fetched_at) OVER (PARTITION BY city ORDER BY fetched_at) AS gap_start,
        fetched_at AS gap_end
    FROM city_readings
    QUALIFY gap_end > gap_start + INTERVAL 6 HOUR
)
SELECT g.*, count(f.response_id) AS failed_responses
FROM gaps g
LEFT JOIN (FROM decoded_responses WHERE NOT accepted) f
    ON f.city = g.city AND f.fetched_at > g.gap_start AND f.fetched_at < g.gap_end
GROUP BY ALL
