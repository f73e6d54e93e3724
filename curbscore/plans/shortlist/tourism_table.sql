SELECT lower(trim(city, ' ')) AS city,
    if(isfinite(tourists_count_cr), tourists_count_cr, NULL) AS tourists_count_cr
FROM tourism_cities
