-- uses: weather_ingest_job
SELECT city, temp_marks + rain_marks AS weather_raw_score,
    round(
        (weather_raw_score / sum(weather_raw_score) OVER () * 100)::VARCHAR::DECIMAL(38, 20), 2
    )::DOUBLE AS weather_score
FROM weather_ingest_job
