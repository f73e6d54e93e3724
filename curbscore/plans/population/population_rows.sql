-- uses: html_table_rows
SELECT page_id, row_pos,
    if(len(cells) > 4,
        lower(regexp_replace(split_part(cells[2], '(', 1), '[\s\pZ]+$', '')), NULL) AS city,
    if(len(cells) > 4, nullif(cells[3], ''), NULL) AS state,
    if(len(cells) > 4 AND regexp_full_match(cells[4], '[0-9,.]+'),
        try_cast(regexp_replace(cells[4], '[,.]', '', 'g') AS BIGINT), NULL) AS population,
    CASE
        WHEN len(cells) <= 4 THEN 'short'
        WHEN population IS NULL THEN 'bad_population'
        ELSE 'valid'
    END AS status
FROM html_table_rows
