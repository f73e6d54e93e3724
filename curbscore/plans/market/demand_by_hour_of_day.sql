-- uses: all_city_demand, time_scores
SELECT city, hour, base_demand + time_score * 0.10 AS expected_demand,
    expected_demand / nullif(fsum(expected_demand) OVER (PARTITION BY hour), 0) * 100
        AS contribution
FROM (SELECT city, base_demand, unnest(range(24)) AS hour FROM all_city_demand)
JOIN time_scores USING (hour)
