SELECT * FROM main.weather_payloads WHERE fetched_at <= TIMESTAMP '2024-01-15 09:00:00'
