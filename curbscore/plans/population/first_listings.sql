-- uses: population_rows
SELECT * FROM population_rows
WHERE status = 'valid' AND city <> ''
QUALIFY row_number() OVER (PARTITION BY city ORDER BY page_id, row_pos) = 1
