-- uses: population_rows
SELECT row_number() OVER (ORDER BY page_id, row_pos) AS pos, city, population
FROM population_rows
WHERE status = 'valid'
QUALIFY pos <= 15
