-- uses: city_shortlist, revenue_score, transport_score, poi_score, safety_score
WITH shares(signal, name, pct, score) AS (
    SELECT 'revenue', city, revenue_pct, s.revenue_score FROM revenue_score s
    UNION ALL SELECT 'transport', city, transport_pct, s.transport_score FROM transport_score s
    UNION ALL SELECT 'poi', city, poi_pct, s.poi_score FROM poi_score s
    UNION ALL SELECT 'safety', city, safety_pct, s.safety_score FROM safety_score s
), fates AS (
    SELECT signal, pct, score, CASE
        WHEN coalesce(trim(name, ' '), '') = '' THEN 'no_city'
        WHEN city IS NULL THEN 'off_shortlist'
        WHEN row_number() OVER (PARTITION BY signal, city ORDER BY pct DESC NULLS LAST) = 1
            THEN 'used'
        ELSE 'repeat'
    END AS fate
    FROM shares LEFT JOIN city_shortlist ON city = lower(trim(name, ' '))
)
SELECT signal, fate, count(*) AS row_count, coalesce(fsum(pct), 0) AS pct_sum,
    coalesce(sum(score::DECIMAL(38, 2)), 0)::DOUBLE AS score_sum
FROM fates
GROUP BY signal, fate
