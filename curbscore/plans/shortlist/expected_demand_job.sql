-- uses: shortlist_demand_by_hour
SELECT city, expected_demand, row_number() OVER (ORDER BY expected_demand DESC, city) AS demand_rank
FROM shortlist_demand_by_hour
WHERE hour = 9
