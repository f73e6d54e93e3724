-- uses: weather_readings, first_listings, highest_tourists
SELECT response_id, city, temp_marks + rain_marks AS weather_raw_score,
    population IS NOT NULL AS listed, state,
    coalesce(population // 100000, 15) AS population_L,
    coalesce(tourists, 1) AS tourists_count_cr
FROM weather_readings LEFT JOIN first_listings USING (city) LEFT JOIN highest_tourists USING (city)
