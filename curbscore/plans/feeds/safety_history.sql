-- uses: validated_lines
WITH reports AS (
    SELECT city, exported_at, try_cast(texts AS BIGINT[]) AS figures
    FROM validated_lines
    WHERE feed = 'safety' AND status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY city, exported_at ORDER BY file_id DESC, line_no DESC
    ) = 1
), starts AS (
    SELECT * FROM reports
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY city ORDER BY exported_at)
)
SELECT city, exported_at AS valid_from,
    lead(exported_at) OVER (PARTITION BY city ORDER BY exported_at) AS valid_to,
    figures[1] AS safety_index, figures[2] AS crime_rate
FROM starts
