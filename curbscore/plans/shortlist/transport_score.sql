-- uses: transport_ingest_job
SELECT city,
    try_cast(flight_pop::HUGEINT + rail_pop AS BIGINT) AS transport_raw_score,
    transport_raw_score / nullif(sum(transport_raw_score) OVER (), 0)::DOUBLE * 100
        AS transport_pct,
    round(transport_pct::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS transport_score
FROM transport_ingest_job
