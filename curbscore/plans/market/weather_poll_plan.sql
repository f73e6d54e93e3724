-- uses: past_payloads as weather_payloads, all_city_demand
WITH cities AS (
    SELECT city, base_demand, max(fetched_at) FILTER (accepted) AS last_reading_at,
        (count(*) FILTER (accepted) + 1) / (count(response_id) + 1) AS success_rate,
        if(
            last_reading_at IS NULL,
            1,
            greatest(0, least(1, epoch(TIMESTAMP '2024-01-15 09:00:00' - last_reading_at) / 86400))
        ) AS staleness,
        base_demand * staleness * success_rate AS priority
    FROM all_city_demand LEFT JOIN decoded_responses USING (city)
    GROUP BY city, base_demand
)
SELECT *, row_number() OVER (ORDER BY priority DESC, city) AS turn
FROM cities
WHERE priority > 0
QUALIFY turn <= 1000
