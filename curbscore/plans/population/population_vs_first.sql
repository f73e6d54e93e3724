-- uses: population_rows
SELECT page_id, row_pos, city, population,
    first(population) OVER (ORDER BY page_id, row_pos) AS first_population,
    population / nullif(first_population, 0) * 100 AS pct_of_first
FROM population_rows
WHERE status = 'valid'
