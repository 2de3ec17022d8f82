-- Air-quality runs loaded all or nothing in order of earliest call: a run with any violation fails and inserts nothing.
WITH runs AS (
    SELECT execution_id, min(called_at) AS run_ts FROM api_calls GROUP BY 1 HAVING bool_or(feed = 'air_quality')
), usable AS (
    SELECT execution_id, count(*) AS staged FROM {usable_air_quality_rows} u GROUP BY 1
), broken AS (
    SELECT execution_id, count(*) AS violations FROM {air_quality_schema_violations} v JOIN api_calls c USING (call_id) GROUP BY 1
), states AS (
    SELECT execution_id, run_ts, coalesce(staged, 0) AS staged, coalesce(violations, 0) AS violations,
           CASE WHEN coalesce(staged, 0) = 0 THEN 'NO_DATA' WHEN coalesce(violations, 0) > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status
    FROM runs LEFT JOIN usable USING (execution_id) LEFT JOIN broken USING (execution_id)
), firsts AS (
    SELECT station_id, measured_at, arg_min(execution_id, (run_ts, execution_id)) AS execution_id
    FROM {usable_air_quality_rows} u JOIN states s USING (execution_id) WHERE status = 'SUCCESS' GROUP BY 1, 2
), new AS (
    SELECT execution_id, count(*) AS inserted FROM firsts GROUP BY 1
)
SELECT execution_id, status, staged, violations, coalesce(inserted, 0) AS inserted,
       CASE WHEN status = 'SUCCESS' THEN staged - coalesce(inserted, 0) ELSE 0 END AS duplicates,
       CAST(sum(coalesce(inserted, 0)) OVER (ORDER BY run_ts, execution_id) AS BIGINT) AS total
FROM states LEFT JOIN new USING (execution_id)
