SELECT hour,
    [0, 0, 0, 0, 0, 0, 2, 4, 6, 10, 6, 6, 10, 10, 10, 4, 4, 6, 8, 10, 10, 10, 2, 2]
        [hour + 1]::BIGINT AS time_value,
    round(time_value / 120 * 100, 2) AS time_score
FROM range(24) hours(hour)
