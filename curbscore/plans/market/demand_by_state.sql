-- uses: all_city_demand
SELECT grouping(d.state) = 1 AS is_total, coalesce(d.state, 'all') AS state, count(*) AS cities,
    fsum(d.base_demand) AS base_demand,
    fsum(d.base_demand) / (SELECT nullif(fsum(base_demand), 0) FROM all_city_demand) * 100
        AS demand_pct,
    arg_min(city, demand_rank) AS top_city
FROM all_city_demand d
GROUP BY ROLLUP (d.state)
HAVING count(*) > 0
