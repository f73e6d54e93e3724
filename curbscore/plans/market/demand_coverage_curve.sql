-- uses: all_city_demand
SELECT *, lag(cumulative_pct, 1, 0) OVER (ORDER BY demand_rank) < 80 AS in_core
FROM (
    SELECT city, demand_rank,
        fsum(base_demand) OVER (ORDER BY demand_rank) / fsum(base_demand) OVER () * 100
            AS cumulative_pct
    FROM all_city_demand
    WHERE base_demand > 0
)
