-- uses: city_readings
SELECT response_id, city, fetched_at,
    lag(marks) OVER (PARTITION BY city ORDER BY fetched_at, response_id) AS old_marks,
    marks AS new_marks
FROM city_readings
QUALIFY old_marks <> new_marks
