-- uses: first_listings, highest_tourists
WITH cities AS (
    SELECT *,
        row_number() OVER (PARTITION BY state ORDER BY tourists DESC NULLS LAST, city) AS place,
        if(tourists IS NOT NULL AND place <= 5, place, NULL) AS pick
    FROM first_listings LEFT JOIN highest_tourists USING (city)
    WHERE state IS NOT NULL
)
SELECT state,
    row_number() OVER (PARTITION BY state ORDER BY pick NULLS LAST, page_id, row_pos) AS slot,
    city, if(pick IS NULL, 'population', 'tourism') AS source
FROM cities
QUALIFY slot <= 10
