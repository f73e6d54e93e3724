-- uses: all_city_demand
SELECT city, weather_score, expected_demand, contribution
FROM all_city_score_matrix JOIN all_city_demand USING (city)
