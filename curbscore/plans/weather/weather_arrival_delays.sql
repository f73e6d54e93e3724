WITH responses AS (
    SELECT fetched_at::DATE AS day, count(*) - 1 AS repeats,
        (epoch_us(stored_at) - epoch_us(fetched_at)) / 1e6 AS delay
    FROM weather_payloads
    GROUP BY response_id, fetched_at, stored_at
)
SELECT day, count(*) AS responses, sum(repeats)::BIGINT AS repeats,
    count(*) FILTER (delay > 600) AS late_responses,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_delay,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay,
    max(delay) AS max_delay
FROM responses
GROUP BY day
