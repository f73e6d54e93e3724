-- uses: shortlist_scores
SELECT city, coalesce(COLUMNS('.*_score'), 0) AS '\0' FROM shortlist_scores
