SELECT city, count(*) AS estimated_rows
FROM (SELECT lower(trim(city, ' ')) AS city FROM weather_payloads)
WHERE city <> ''
GROUP BY city
QUALIFY estimated_rows * 200 >= sum(estimated_rows) OVER ()
