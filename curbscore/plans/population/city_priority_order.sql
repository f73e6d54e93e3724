-- uses: first_listings, highest_tourists
SELECT city,
    row_number() OVER (ORDER BY source DESC, tourists DESC NULLS LAST, page_id, row_pos, city)
        AS slot,
    source
FROM (
    SELECT city, tourists, 'tourism' AS source FROM highest_tourists
    UNION ALL BY NAME
    SELECT city, page_id, row_pos, 'population' AS source
    FROM first_listings ANTI JOIN highest_tourists USING (city)
)
