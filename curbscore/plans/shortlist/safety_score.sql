SELECT city,
    (safety_index::HUGEINT - crime_rate + 100) / 2 AS safety_raw,
    safety_raw / nullif(sum(safety_raw) OVER (), 0) * 100 AS safety_pct,
    round(safety_pct::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS safety_score
FROM safety
