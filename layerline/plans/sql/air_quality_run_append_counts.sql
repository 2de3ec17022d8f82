-- Per air-quality run loaded in order of earliest call: staged, inserted, duplicate and total rows.
WITH runs AS (SELECT execution_id, min(called_at) AS run_ts FROM api_calls WHERE feed = 'air_quality' GROUP BY 1),
rows AS (SELECT u.*, r.run_ts FROM {usable_air_quality_rows} u JOIN runs r USING (execution_id) WHERE NOT violates),
firsts AS (SELECT station_id, measured_at, arg_min(execution_id, (run_ts, execution_id)) AS first_run FROM rows GROUP BY 1, 2),
counts AS (
    SELECT r.execution_id, r.run_ts, count(*) AS staged,
           count(DISTINCT CASE WHEN f.first_run = r.execution_id THEN (r.station_id, r.measured_at) END) AS inserted
    FROM rows r JOIN firsts f ON r.station_id = f.station_id AND r.measured_at = f.measured_at
    GROUP BY 1, 2
)
SELECT execution_id, staged, inserted, staged - inserted AS duplicates,
       CAST(sum(inserted) OVER (ORDER BY run_ts, execution_id) AS BIGINT) AS total
FROM counts
