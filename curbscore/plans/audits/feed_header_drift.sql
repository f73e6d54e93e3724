-- uses: delivered_lines, feed_columns
WITH headers AS (
    SELECT feed, f.exported_at, l.header AS found, ['city'] || names AS declared
    FROM feed_files f
    JOIN feed_columns ON f.file_name = feed || '.csv'
    LEFT JOIN delivered_lines l ON l.file_id = f.file_id AND line_no = 1
)
SELECT feed, array_to_string(found, ',') AS header, count(*) AS files,
    min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
    array_to_string([name FOR name IN declared IF name NOT IN coalesce(found, [])], ',')
        AS missing_columns,
    array_to_string(list_filter(
        coalesce(found, []),
        lambda name, place: name NOT IN declared AND place = list_position(found, name)
    ), ',') AS extra_columns
FROM headers
GROUP BY feed, found, declared
