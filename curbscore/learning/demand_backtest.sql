-- uses: usable_counts, all_city_demand
WITH signals AS (
    SELECT ['city', 'transport', 'poi', 'revenue', 'weather', 'safety', 'blend'] AS names
), examples AS (
    SELECT y, unnest((SELECT names FROM signals)) AS signal, unnest([
        city_score, transport_score, poi_score, revenue_score, weather_score, safety_score,
        base_demand
    ]) AS x
    FROM all_city_score_matrix
    JOIN all_city_demand USING (city)
    JOIN (SELECT city, avg(rides) AS y FROM usable_counts GROUP BY city) USING (city)
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY signal ORDER BY x)
            + count(*) OVER (PARTITION BY signal, x) / 2 AS rx,
        rank() OVER (PARTITION BY signal ORDER BY y)
            + count(*) OVER (PARTITION BY signal, y) / 2 AS ry
    FROM examples
)
SELECT signal, count(x) AS cities,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS pearson,
    if(pearson IS NULL, NULL, corr(rx, ry)) AS spearman
FROM (SELECT unnest(names) AS signal FROM signals) LEFT JOIN ranked USING (signal)
GROUP BY signal
