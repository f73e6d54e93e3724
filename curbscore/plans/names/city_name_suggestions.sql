-- uses: feed_rows, first_listings
-- DuckDB counts edits in bytes, so each other character is replaced by an unused ASCII one.
-- Two edits leave one third of a name intact, which keeps most pairs from being measured.
WITH names AS (
    SELECT city, true AS listed FROM first_listings
    UNION
    SELECT city, false FROM feed_rows ANTI JOIN first_listings USING (city) WHERE city IS NOT NULL
), letters AS (
    SELECT DISTINCT unnest(regexp_extract_all(city, '(?s).')) AS letter FROM names
), coded AS (
    SELECT *, translate(
        city,
        (SELECT coalesce(string_agg(letter, ''), '') FROM letters WHERE unicode(letter) > 127),
        (SELECT string_agg(chr(n::INT), '') FROM range(1, 128) codes(n)
            WHERE chr(n::INT) NOT IN (SELECT letter FROM letters))
    ) AS code, length(city) AS size
    FROM names
), near AS (
    SELECT n.city, w.city AS suggestion, CASE
        WHEN contains(w.code, n.head) OR contains(w.code, n.middle) OR contains(w.code, n.tail)
        THEN levenshtein(n.code, w.code)
    END AS distance
    FROM (
        SELECT *, code[:size // 3] AS head, code[size // 3 + 1:2 * size // 3] AS middle,
            code[2 * size // 3 + 1:] AS tail, unnest(range(size - 2, size + 3)) AS other_size
        FROM coded WHERE NOT listed
    ) n JOIN coded w ON w.listed AND w.size = n.other_size
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY n.city ORDER BY distance, suggestion) = 1
)
SELECT city, suggestion, distance FROM names LEFT JOIN near USING (city) WHERE NOT listed
