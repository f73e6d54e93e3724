-- uses: all_city_score_matrix
SELECT city, state,
    city_score * 0.20 + transport_score * 0.20 + poi_score * 0.15 + revenue_score * 0.15
        + weather_score * 0.10 + safety_score * 0.10 AS base_demand,
    base_demand + 8.33::DOUBLE * 0.10 AS expected_demand,
    expected_demand / nullif(fsum(expected_demand) OVER (), 0) * 100 AS contribution,
    row_number() OVER (ORDER BY base_demand DESC, city) AS demand_rank
FROM all_city_score_matrix JOIN all_city_dimension USING (city)
