-- uses: delivered_lines, feed_columns
WITH picked AS (
    SELECT *, lower(trim(fields[list_position(header, 'city')], ' ')) AS city,
        [nullif(trim(fields[list_position(header, name)], ' '), '') FOR name IN names] AS texts
    FROM delivered_lines JOIN feed_columns ON file_name = feed || '.csv'
    WHERE line_no > 1
)
SELECT file_id, line_no, exported_at, feed, city, texts,
    CASE
        WHEN header IS NULL OR NOT list_has_all(header, names || ['city']) THEN 'missing_column'
        WHEN fields IS NULL OR len(fields) <> len(header) THEN 'bad_shape'
        WHEN list_count(texts) > len(list_filter(texts, lambda text: if(
            feed = 'tourism_cities',
            regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(text AS DOUBLE)),
            regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
        ))) THEN 'bad_number'
        WHEN city = '' THEN 'no_city'
        ELSE 'ok'
    END AS status
FROM picked
