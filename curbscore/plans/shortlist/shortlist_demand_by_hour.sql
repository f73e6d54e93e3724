-- uses: score_matrix_job, time_scores
WITH blended AS (
    SELECT city, hour, time_score, round((
        city_score * 0.20 + transport_score * 0.20 + poi_score * 0.15 + revenue_score * 0.15
        + weather_score * 0.10 + safety_score * 0.10 + time_score * 0.10
    )::VARCHAR::DECIMAL(38, 20), 2) AS demand
    FROM (SELECT *, unnest(range(24)) AS hour FROM score_matrix_job) JOIN time_scores USING (hour)
)
SELECT city, hour, time_score, demand::DOUBLE AS expected_demand,
    round((
        expected_demand / nullif(sum(demand) OVER (PARTITION BY hour), 0)::DOUBLE * 100
    )::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS contribution
FROM blended
