-- uses: city_shortlist, highest_tourists
SELECT city, coalesce(tourists, 1) AS tourists_count_cr,
    coalesce(population // 100000, 15) AS population_L
FROM city_shortlist
LEFT JOIN highest_tourists USING (city)
LEFT JOIN (
    SELECT city, arg_min(population, pos) AS population FROM population_table GROUP BY city
) USING (city)
