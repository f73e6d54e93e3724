SELECT feed, city AS spelling, nullif(lower(trim(city, ' ')), '') AS city, measures
FROM (
    SELECT 'tourism_cities' AS feed, city, [tourists_count_cr] AS measures FROM tourism_cities
    UNION ALL
    SELECT 'movements', city, [airport_count, rail_count, flights_per_day, trains_per_day]
    FROM movements
    UNION ALL
    SELECT 'poi', city, [office_count, pg_count, col_uni_count, malls_count] FROM poi
    UNION ALL
    SELECT 'safety', city, [safety_index, crime_rate] FROM safety
    UNION ALL
    SELECT 'third_parties', city, [revenue_delivery_apps, revenue_ride_sharing] FROM third_parties
)
