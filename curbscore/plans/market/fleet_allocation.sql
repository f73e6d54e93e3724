-- uses: all_city_demand
SELECT city, quota, floor(quota)::BIGINT + (
    row_number() OVER (ORDER BY quota - floor(quota) DESC, city)
    <= 1000000 - sum(floor(quota)) OVER ()
)::BIGINT AS vehicles
FROM (
    SELECT city, base_demand / fsum(base_demand) OVER () * 1000000 AS quota
    FROM all_city_demand
    WHERE base_demand > 0
)
