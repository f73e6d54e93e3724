-- uses: tourism_table
SELECT city, max(tourists_count_cr) AS tourists FROM tourism_table WHERE city <> '' GROUP BY city
