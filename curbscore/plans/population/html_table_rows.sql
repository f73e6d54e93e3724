-- Every tag with the text after it is a token. Only the entities named here are decoded.
WITH tokens AS (
    SELECT page_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS pos
    FROM (
        SELECT page_id, regexp_extract_all(
            regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g'),
            '<(?:"[^"]*"|''[^'']*''|[^>])*>[^<]*'
        ) AS parts
        FROM population_pages
    )
), tags AS (
    SELECT page_id, pos,
        lower(regexp_extract(token, '^<(/?\w+)', 1)) AS tag,
        regexp_replace(token, '^<(?:"[^"]*"|''[^'']*''|[^>])*>', '') AS text,
        trim(regexp_extract(token, '(?i)\sclass\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"''')
            AS class,
        count_if(tag = 'table') OVER so_far - count_if(tag = '/table') OVER so_far AS depth
    FROM tokens
    WINDOW so_far AS (PARTITION BY page_id ORDER BY pos)
), elements AS (
    SELECT *, coalesce(CASE tag
        WHEN 'table' THEN min(pos) FILTER (tag = '/table') OVER later
        WHEN 'tr' THEN min(pos) FILTER (tag IN ('/table', 'tr', '/tr')) OVER later
        ELSE min(pos) FILTER (tag IN ('/table', 'tr', '/tr', 'td', '/td', 'th')) OVER later
    END, 1e18) AS stop
    FROM tags
    WINDOW later AS (
        PARTITION BY page_id, depth + (tag = '/table')::INT ORDER BY pos
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
), lists AS (
    SELECT page_id, min(pos) AS pos, arg_min(stop, pos) AS stop
    FROM elements
    WHERE tag = 'table' AND list_contains(regexp_split_to_array(class, '\s+'), 'wikitable')
    GROUP BY page_id
), list_rows AS (
    SELECT e.page_id, e.pos, e.stop,
        row_number() OVER (PARTITION BY e.page_id ORDER BY e.pos) - 1 AS row_pos
    FROM elements e JOIN lists l ON e.page_id = l.page_id AND e.pos BETWEEN l.pos AND l.stop
    WHERE e.tag = 'tr'
), raw_cells AS (
    SELECT c.page_id, c.pos, string_agg(t.text, '' ORDER BY t.pos) AS text
    FROM elements c JOIN tags t ON t.page_id = c.page_id AND t.pos >= c.pos AND t.pos < c.stop
    WHERE c.tag = 'td'
    GROUP BY c.page_id, c.pos
), cells AS (
    SELECT page_id, pos, regexp_replace(array_to_string(list_transform(
        regexp_extract_all(text, '&#?\w+;|[^&]+|&'),
        lambda part: CASE
            WHEN part LIKE '&#x%' THEN chr(('0' || part[3:-2])::INT)
            WHEN part LIKE '&#%' THEN chr(part[3:-2]::INT)
            ELSE coalesce(
                MAP {'&nbsp;': chr(160), '&mdash;': chr(8212), '&amp;': '&', '&quot;': '"'}[part],
                part
            )
        END
    ), ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text
    FROM raw_cells
)
SELECT r.page_id, r.row_pos,
    coalesce(list(coalesce(c.text, '') ORDER BY c.pos) FILTER (c.pos IS NOT NULL), []) AS cells
FROM list_rows r LEFT JOIN cells c ON c.page_id = r.page_id AND c.pos BETWEEN r.pos AND r.stop
WHERE r.row_pos > 0
GROUP BY r.page_id, r.row_pos
