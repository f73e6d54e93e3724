-- uses: city_ingest_job
SELECT city,
    population_L / nullif(sum(population_L) OVER (), 0)::DOUBLE * 100 AS population_pct,
    tourists_count_cr / nullif(fsum(tourists_count_cr) OVER (), 0) * 100 AS tourist_pct,
    round(((population_pct + tourist_pct) / 2)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS city_score
FROM city_ingest_job
