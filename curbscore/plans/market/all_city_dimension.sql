-- uses: first_listings, highest_tourists
SELECT city, coalesce(state, 'unknown') AS state,
    coalesce(population // 100000, 15) AS population_L,
    coalesce(tourists, 1) AS tourists_count_cr,
    population IS NULL AS population_defaulted,
    tourists IS NULL AS tourists_defaulted
FROM first_listings FULL JOIN highest_tourists USING (city)
