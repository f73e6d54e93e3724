-- uses: population_rows
SELECT page_id, list_rows, valid_rows,
    if(html <> '', nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS copy_of,
    CASE
        WHEN coalesce(html, '') = '' THEN 'blank'
        WHEN list_rows = 0 THEN 'no_list'
        WHEN copy_of IS NOT NULL THEN 'repeat'
        WHEN valid_rows = 0 THEN 'no_valid_rows'
        ELSE 'ok'
    END AS verdict
FROM (
    SELECT page_id, html, count(row_pos) AS list_rows,
        count(*) FILTER (status = 'valid') AS valid_rows
    FROM population_pages LEFT JOIN population_rows USING (page_id)
    GROUP BY page_id, html
)
