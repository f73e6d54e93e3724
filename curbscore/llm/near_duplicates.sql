-- uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 3, sign(len(words)))),
        lambda skipped: array_to_string(words[skipped + 1:skipped + 4], ' ')
    )) AS shingle
    FROM document_words
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
    component_id = doc_id AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
