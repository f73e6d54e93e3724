-- uses: decoded_responses
SELECT response_id, city, fetched_at, temperature,
    CASE WHEN temperature < 20 THEN 25 WHEN temperature <= 30 THEN 50 ELSE 10 END::BIGINT
        AS temp_marks,
    rainfall_mm,
    CASE
        WHEN rainfall_mm = 0 THEN 50
        WHEN rainfall_mm <= 2 THEN 40
        WHEN rainfall_mm <= 5 THEN 25
        WHEN rainfall_mm <= 10 THEN 10
        ELSE 0
    END::BIGINT AS rain_marks
FROM decoded_responses
WHERE accepted
