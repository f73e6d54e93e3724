-- uses: all_city_demand
SELECT dropped_signal, city,
    if(dropped_signal = 'city', 0, city_score * 0.20)
        + if(dropped_signal = 'transport', 0, transport_score * 0.20)
        + if(dropped_signal = 'poi', 0, poi_score * 0.15)
        + if(dropped_signal = 'revenue', 0, revenue_score * 0.15)
        + if(dropped_signal = 'weather', 0, weather_score * 0.10)
        + if(dropped_signal = 'safety', 0, safety_score * 0.10) AS scenario_demand,
    row_number() OVER (PARTITION BY dropped_signal ORDER BY scenario_demand DESC, city)
        AS scenario_rank,
    demand_rank - scenario_rank AS rank_gain
FROM (
    SELECT *, unnest(['city', 'transport', 'poi', 'revenue', 'weather', 'safety']) AS dropped_signal
    FROM all_city_score_matrix JOIN all_city_demand USING (city)
)
