-- uses: feed_rows
SELECT feed, city, count(*) AS row_count, count(DISTINCT spelling) AS spellings,
    count(DISTINCT measures) AS versions
FROM feed_rows
WHERE city IS NOT NULL
GROUP BY feed, city
HAVING row_count > 1
