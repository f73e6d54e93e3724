-- uses: all_city_demand
SELECT city, signal, points, points / nullif(base_demand, 0) * 100 AS pct_of_demand,
    row_number() OVER (PARTITION BY city ORDER BY points DESC, signal) AS driver_rank
FROM (
    SELECT city, base_demand,
        unnest(['city', 'transport', 'poi', 'revenue', 'weather', 'safety']) AS signal,
        unnest([
            city_score * 0.20, transport_score * 0.20, poi_score * 0.15, revenue_score * 0.15,
            weather_score * 0.10, safety_score * 0.10
        ]) AS points
    FROM all_city_score_matrix JOIN all_city_demand USING (city)
)
