-- uses: validated_lines
SELECT file_id, line_no, feed, status, if(status = 'ok', city, NULL) AS city,
    if(status = 'ok', try_cast(texts AS DOUBLE[]), NULL) AS measures
FROM validated_lines
