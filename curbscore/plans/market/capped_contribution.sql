-- uses: all_city_demand
-- Cap the cities above the ceiling, share out the rest again, and repeat until nothing changes.
WITH RECURSIVE cities AS (
    SELECT city, base_demand, base_demand / fsum(base_demand) OVER () * 100 AS uncapped_pct,
        300 / count(*) OVER () AS ceiling
    FROM all_city_demand
    WHERE base_demand > 0
), passes AS (
    SELECT *, 0 AS pass, uncapped_pct AS pct FROM cities
    UNION ALL
    SELECT * REPLACE (pass + 1 AS pass, if(
        pct >= ceiling,
        ceiling,
        base_demand * (100 - fsum(if(pct >= ceiling, ceiling, 0)) OVER ())
            / fsum(if(pct < ceiling, base_demand, 0)) OVER ()
    ) AS pct)
    FROM passes
    QUALIFY bool_or(passes.pct > ceiling) OVER ()
)
SELECT city, uncapped_pct, pct AS capped_pct FROM passes QUALIFY pass = max(pass) OVER ()
