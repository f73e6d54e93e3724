-- uses: decoded_responses
SELECT response_id, raw_city AS city, fetched_at,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN body IS NULL THEN 'not_object'
        WHEN NOT json_exists(body, '$.main') THEN 'no_main'
        ELSE 'no_temperature'
    END AS reason,
    if(json_type(body, '$.cod') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), body ->> '$.cod', NULL) AS code
FROM decoded_responses
WHERE NOT accepted
