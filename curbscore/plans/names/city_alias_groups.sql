-- uses: decoded_responses
WITH RECURSIVE links AS (
    SELECT DISTINCT city, try_cast(body ->> '$.id' AS BIGINT) AS place
    FROM decoded_responses
    WHERE accepted AND city IS NOT NULL AND place IS NOT NULL
        AND json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
), reached(city, place) AS (
    SELECT city, place FROM links
    UNION
    SELECT r.city, b.place
    FROM reached r JOIN links a ON a.place = r.place JOIN links b ON b.city = a.city
)
SELECT r.city, min(l.city) AS group_city, count(DISTINCT l.city) AS group_cities,
    count(DISTINCT place) AS group_places
FROM reached r JOIN links l USING (place)
GROUP BY r.city
