-- uses: document_words
WITH postings AS (
    SELECT doc_id, length, term, count(*) AS frequency, count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT doc_id, len(words) AS length, unnest(words) AS term FROM document_words)
    GROUP BY doc_id, length, term
),
corpus AS (SELECT count(*) AS total, avg(len(words)) AS mean_length FROM document_words),
impacts AS (
    SELECT doc_id, term, ln(1 + (total - holders + 0.5) / (holders + 0.5)) AS idf,
        1.2 * (0.25 + 0.75 * length / mean_length) AS damping,
        ceil(idf * 2.2 * frequency / (frequency + damping) * 2 ** 20) / 2 ** 20 AS impact
    FROM postings, corpus
),
scores AS (
    SELECT asked.doc_id AS query_id, impacts.doc_id, sum(impact) AS score
    FROM postings AS asked JOIN impacts USING (term)
    WHERE asked.doc_id % 100 = 0
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank,
    doc_id, score
FROM scores
QUALIFY rank <= 10
