-- uses: score_matrix_job, time_scores, readings_by_instant
WITH hours AS (
    SELECT generate_series(min(hour_end), max(hour_end), INTERVAL 1 HOUR) AS moments
    FROM (
        SELECT date_trunc('hour', fetched_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS hour_end
        FROM weather_payloads
    )
), weathered AS (
    SELECT g.* EXCLUDE (weather_score), coalesce(round((
        marks / sum(marks) OVER (PARTITION BY as_of) * 100
    )::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE, 0) AS weather_score
    FROM (SELECT *, unnest((SELECT moments FROM hours)) AS as_of FROM score_matrix_job) g
    ASOF LEFT JOIN readings_by_instant r ON g.city = r.city AND g.as_of >= r.fetched_at
), blended AS (
    SELECT as_of, city, weather_score, round((
        city_score * 0.20 + transport_score * 0.20 + poi_score * 0.15 + revenue_score * 0.15
        + weather_score * 0.10 + safety_score * 0.10 + time_score * 0.10
    )::VARCHAR::DECIMAL(38, 20), 2) AS demand
    FROM weathered JOIN time_scores ON hour = hour(as_of)
)
SELECT as_of, city, weather_score, demand::DOUBLE AS expected_demand,
    round((
        expected_demand / nullif(sum(demand) OVER (PARTITION BY as_of), 0)::DOUBLE * 100
    )::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS contribution
FROM blended
