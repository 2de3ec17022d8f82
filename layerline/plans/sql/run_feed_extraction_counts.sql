-- Per run and feed: calls, ok calls, calls with data, valid records, errors.
WITH c AS (
    SELECT execution_id, feed, ok, status,
           CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' THEN CAST(body AS JSON) END AS j
    FROM api_calls
), flags AS (
    SELECT execution_id, feed, ok,
           coalesce(ok AND j IS NOT NULL AND (feed <> 'air_quality'
               OR (json_extract_string(j, '$.status') = 'ok' AND json_type(j, '$.data') = 'OBJECT')), false) AS with_data,
           coalesce(ok AND j IS NOT NULL AND status = 200 AND CASE WHEN feed = 'air_quality' THEN
               json_extract_string(j, '$.status') = 'ok' AND json_type(j, '$.data') = 'OBJECT'
               AND json_type(j, '$.data.aqi') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
               AND coalesce(length(json_extract_string(j, '$.data.time.s')), 0) > 0
               ELSE json_extract_string(j, '$.current.time') IS NOT NULL END, false) AS valid
    FROM c
)
SELECT execution_id, feed, count(*) AS calls, count(*) FILTER (WHERE ok) AS calls_ok,
       count(*) FILTER (WHERE with_data) AS calls_with_data, count(*) FILTER (WHERE valid) AS valid_records,
       count(*) - count(*) FILTER (WHERE with_data) AS errors
FROM flags GROUP BY 1, 2
