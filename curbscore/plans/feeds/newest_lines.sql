-- uses: validated_lines
SELECT * FROM validated_lines
WHERE status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY feed, city ORDER BY exported_at DESC, file_id DESC, line_no DESC
) = 1
