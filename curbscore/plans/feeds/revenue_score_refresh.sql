-- uses: revenue_upsert
SELECT city,
    earlier / nullif(sum(earlier) OVER (), 0) * 100 AS old_pct,
    later / nullif(sum(later) OVER (), 0) * 100 AS new_pct,
    if(earlier IS NULL, NULL, rank() OVER (ORDER BY earlier DESC NULLS LAST)) AS old_rank,
    if(later IS NULL, NULL, rank() OVER (ORDER BY later DESC NULLS LAST)) AS new_rank
FROM (
    SELECT city, delivery::HUGEINT + rides AS earlier,
        revenue_delivery_apps::HUGEINT + revenue_ride_sharing AS later
    FROM revenue_upsert LEFT JOIN revenue_snapshot USING (city)
)
