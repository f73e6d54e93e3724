-- uses: time_scores
SELECT DISTINCT response_id, hour AS local_hour, time_value, time_score
FROM weather_payloads JOIN time_scores ON hour = hour(fetched_at + INTERVAL 330 MINUTE)
