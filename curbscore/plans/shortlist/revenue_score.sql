SELECT *,
    try_cast(revenue_delivery_apps::HUGEINT + revenue_ride_sharing AS BIGINT) AS city_revenue,
    city_revenue / nullif(sum(city_revenue) OVER (), 0)::DOUBLE * 100 AS revenue_pct,
    round(revenue_pct::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS revenue_score
FROM third_parties
