SELECT * REPLACE (lower(trim(city, ' ')) AS city)
FROM ride_counts
WHERE rides >= 0 AND trim(city, ' ') <> ''
