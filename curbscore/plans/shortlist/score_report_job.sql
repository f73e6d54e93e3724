-- uses: shortlist_demand_by_hour
SELECT city, city_score, transport_score, poi_score, revenue_score, weather_score, safety_score,
    time_score, expected_demand
FROM shortlist_scores JOIN shortlist_demand_by_hour USING (city)
WHERE hour = 9
