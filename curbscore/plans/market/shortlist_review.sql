-- uses: all_city_demand, city_shortlist
SELECT city, base_demand, demand_rank, slot,
    CASE WHEN demand_rank > 10 THEN 'overrated' WHEN slot IS NULL THEN 'overlooked' ELSE 'confirmed'
    END AS verdict
FROM all_city_demand LEFT JOIN city_shortlist USING (city)
WHERE demand_rank <= 10 OR slot IS NOT NULL
