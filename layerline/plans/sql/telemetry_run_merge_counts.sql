-- Per telemetry extract run, applied in order of earliest extract: keys staged, inserted, updated, total.
WITH runs AS (SELECT execution_id, min(extracted_at) AS run_ts FROM meter_telemetry GROUP BY 1),
keys AS (
    SELECT DISTINCT trim(meter_serial) AS meter_serial, timestamp_utc, t.execution_id, r.run_ts
    FROM meter_telemetry t JOIN runs r USING (execution_id)
    WHERE trim(meter_serial) <> '' AND timestamp_utc IS NOT NULL
), firsts AS (
    SELECT meter_serial, timestamp_utc, arg_min(execution_id, (run_ts, execution_id)) AS first_run FROM keys GROUP BY 1, 2
), counts AS (
    SELECT k.execution_id, k.run_ts, count(*) AS staged_keys,
           count(*) FILTER (WHERE f.first_run = k.execution_id) AS inserted
    FROM keys k JOIN firsts f USING (meter_serial, timestamp_utc)
    GROUP BY 1, 2
)
SELECT execution_id, staged_keys, inserted, staged_keys - inserted AS updated,
       CAST(sum(inserted) OVER (ORDER BY run_ts, execution_id) AS BIGINT) AS total
FROM counts
