-- uses: all_city_demand, cities_within_ten_km
WITH RECURSIVE neighbours AS (
    SELECT city, other
    FROM cities_within_ten_km
    WHERE distance_km <= 3
        AND city IN (SELECT city FROM all_city_demand)
        AND other IN (SELECT city FROM all_city_demand)
), reached(city, other) AS (
    SELECT city, other FROM neighbours
    UNION
    SELECT r.city, n.other FROM reached r JOIN neighbours n ON n.city = r.other
)
SELECT r.city, min(other) AS area, count(*) AS area_cities, fsum(base_demand) AS area_demand
FROM reached r JOIN all_city_demand d ON d.city = r.other
GROUP BY r.city
