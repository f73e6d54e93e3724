SELECT *,
    try_cast(flights_per_day::HUGEINT * 200 AS BIGINT) AS flight_pop,
    try_cast(trains_per_day::HUGEINT * 1500 AS BIGINT) AS rail_pop
FROM movements
