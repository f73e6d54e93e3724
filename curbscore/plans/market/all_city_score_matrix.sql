-- uses: all_city_weather, revenue_score, transport_score, poi_score, safety_score
SELECT city, coalesce(COLUMNS('.*_score'), 0) AS '\0'
FROM (
    SELECT d.city,
        (
            population_L / nullif(sum(population_L) OVER (), 0)::DOUBLE * 100
            + tourists_count_cr / nullif(fsum(tourists_count_cr) OVER (), 0) * 100
        ) / 2 AS city_score,
        (SELECT max(revenue_pct) FROM revenue_score s WHERE lower(trim(s.city, ' ')) = d.city)
            AS revenue_score,
        (SELECT max(weather_pct) FROM all_city_weather s WHERE s.city = d.city) AS weather_score,
        (SELECT max(transport_pct) FROM transport_score s WHERE lower(trim(s.city, ' ')) = d.city)
            AS transport_score,
        (SELECT max(poi_pct) FROM poi_score s WHERE lower(trim(s.city, ' ')) = d.city) AS poi_score,
        (SELECT max(safety_pct) FROM safety_score s WHERE lower(trim(s.city, ' ')) = d.city)
            AS safety_score
    FROM all_city_dimension d
)
