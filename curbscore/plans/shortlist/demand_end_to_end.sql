-- uses: expected_demand_job, demand_contribution_job
SELECT *
FROM city_shortlist JOIN expected_demand_job USING (city) JOIN demand_contribution_job USING (city)
