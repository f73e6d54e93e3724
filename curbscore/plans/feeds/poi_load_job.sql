-- uses: delivered_lines
WITH texts AS (
    SELECT file_id, line_no, nullif(fields[list_position(header, 'city')], '') AS city,
        fields[list_position(header, 'office_count')] AS office_count,
        fields[list_position(header, 'pg_count')] AS pg_count,
        fields[list_position(header, 'col_uni_count')] AS col_uni_count,
        fields[list_position(header, 'malls_count')] AS malls_count
    FROM delivered_lines
    WHERE file_name = 'poi.csv' AND line_no > 1
)
SELECT file_id, line_no, city,
    try_cast(regexp_extract(COLUMNS('.*_count'), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS '\0'
FROM texts
