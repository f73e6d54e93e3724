SELECT city,
    try(office_count + pg_count + col_uni_count + malls_count) AS poi_raw_score,
    poi_raw_score / nullif(sum(poi_raw_score) OVER (), 0)::DOUBLE * 100 AS poi_pct,
    round(poi_pct::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS poi_score
FROM poi
