-- uses: delivered_lines
WITH cells AS (
    SELECT file_id, generate_subscripts(header, 1) AS column_pos, unnest(header) AS column_name,
        if(line_no > 1, nullif(trim(unnest(fields), ' '), ''), NULL) AS value
    FROM delivered_lines
    WHERE len(fields) = len(header)
)
SELECT file_id, column_pos, column_name,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN count(try_cast(regexp_extract(value, '^[+-]?[0-9]+$') AS BIGINT)) = count(value)
            THEN 'long'
        WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS value_count
FROM cells
GROUP BY file_id, column_pos, column_name
