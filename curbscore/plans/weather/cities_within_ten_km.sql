-- uses: located_cities
SELECT a.city, b.city AS other,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    ))) AS distance_km
FROM located_cities a JOIN located_cities b ON b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1
WHERE distance_km <= 10
