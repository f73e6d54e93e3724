-- uses: all_city_score_matrix
SELECT *
FROM all_city_score_matrix a
ANTI JOIN all_city_score_matrix b
    ON b.city_score >= a.city_score AND b.revenue_score >= a.revenue_score
    AND b.weather_score >= a.weather_score AND b.transport_score >= a.transport_score
    AND b.poi_score >= a.poi_score AND b.safety_score >= a.safety_score
    AND (
        b.city_score > a.city_score OR b.revenue_score > a.revenue_score
        OR b.weather_score > a.weather_score OR b.transport_score > a.transport_score
        OR b.poi_score > a.poi_score OR b.safety_score > a.safety_score
    )
