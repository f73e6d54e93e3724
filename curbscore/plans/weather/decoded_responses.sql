WITH bodies AS (
    SELECT DISTINCT *,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM weather_payloads
), numbers AS (
    -- A quoted number keeps its quotes as JSON text, and so fails the cast.
    SELECT *,
        try_cast(json_extract(body, '$.main.temp')::VARCHAR AS DOUBLE) AS temp,
        try_cast(json_extract(body, '$.rain.1h')::VARCHAR AS DOUBLE) AS rain,
        try_cast(json_extract(body, '$.coord.lat')::VARCHAR AS DOUBLE) AS lat,
        try_cast(json_extract(body, '$.coord.lon')::VARCHAR AS DOUBLE) AS lon
    FROM bodies
)
SELECT response_id, city AS raw_city, nullif(lower(trim(city, ' ')), '') AS city, fetched_at,
    payload, body, lat, lon,
    coalesce(isfinite(temp), false) AS accepted,
    temp AS temperature,
    if(isfinite(rain), rain, 0) AS rainfall_mm
FROM numbers
