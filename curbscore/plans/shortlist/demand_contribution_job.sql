-- uses: shortlist_demand_by_hour
SELECT city, contribution FROM shortlist_demand_by_hour WHERE hour = 9
