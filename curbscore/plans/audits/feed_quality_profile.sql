-- uses: feed_rows, feed_columns
WITH cells AS (
    SELECT feed, column_name, measures,
        if(isfinite(measures[place]), measures[place], NULL) AS value
    FROM (
        SELECT feed, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
        FROM feed_columns
    ) LEFT JOIN feed_rows USING (feed)
)
SELECT feed, column_name, count(measures) AS row_count, row_count - count(value) AS null_count,
    count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
    count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value
FROM cells
GROUP BY feed, column_name
