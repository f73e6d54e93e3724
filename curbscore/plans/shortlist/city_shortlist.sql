-- uses: population_table, tourism_table
WITH candidates AS (
    SELECT city, row_number() OVER (ORDER BY tourists_count_cr DESC NULLS LAST, city) AS place
    FROM tourism_table WHERE city <> '' QUALIFY place <= 5
    UNION ALL
    SELECT city, 5 + pos FROM population_table WHERE city <> ''
)
SELECT city, row_number() OVER (ORDER BY min(place)) AS slot
FROM candidates
GROUP BY city
QUALIFY slot <= 10
