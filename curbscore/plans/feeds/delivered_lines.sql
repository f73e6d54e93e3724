WITH lines AS (
    SELECT * EXCLUDE (parts), unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (
        SELECT * EXCLUDE (content),
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS parts
        FROM feed_files
    )
), split AS (
    SELECT *, if(
        regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",][^,]*)?)*'),
        list_transform(
            regexp_extract_all(',' || line, ',("([^"]|"")*"|[^,]*)'),
            lambda field: if(field LIKE ',"%', replace(field[3:-2], '""', '"'), field[2:])
        ),
        NULL
    ) AS fields
    FROM lines
    WHERE line <> ''
)
SELECT *, list_transform(
    max(fields) FILTER (line_no = 1) OVER (PARTITION BY file_id),
    lambda name: lower(trim(name, ' '))
) AS header
FROM split
