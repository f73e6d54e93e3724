-- uses: shortlist_demand_by_hour
SELECT city, hour AS run_hour, expected_demand, contribution
FROM shortlist_demand_by_hour
WHERE hour = 18
