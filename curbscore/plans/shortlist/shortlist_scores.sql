-- uses: city_score, revenue_score, weather_score, transport_score, poi_score, safety_score
SELECT c.city, c.city_score,
    (SELECT max(s.revenue_score) FROM revenue_score s WHERE lower(trim(s.city, ' ')) = c.city)
        AS revenue_score,
    (SELECT max(s.weather_score) FROM weather_score s WHERE s.city = c.city) AS weather_score,
    (SELECT max(s.transport_score) FROM transport_score s WHERE lower(trim(s.city, ' ')) = c.city)
        AS transport_score,
    (SELECT max(s.poi_score) FROM poi_score s WHERE lower(trim(s.city, ' ')) = c.city) AS poi_score,
    (SELECT max(s.safety_score) FROM safety_score s WHERE lower(trim(s.city, ' ')) = c.city)
        AS safety_score
FROM city_score c
