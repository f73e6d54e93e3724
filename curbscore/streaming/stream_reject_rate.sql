-- uses: decoded_responses
SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(earlier) AS period_start,
    count(*) AS responses, count(*) FILTER (NOT accepted) AS rejects,
    rejects / responses * 100 AS reject_pct
FROM (SELECT fetched_at, accepted, unnest([0, 15, 30, 45]) AS earlier FROM decoded_responses)
GROUP BY period_start
