-- The five newest air-quality rows inserted by the last run that inserted any, runs loaded in order.
WITH runs AS (SELECT execution_id, min(called_at) AS run_ts FROM api_calls WHERE feed = 'air_quality' GROUP BY 1),
rows AS (SELECT u.*, r.run_ts FROM {usable_air_quality_rows} u JOIN runs r USING (execution_id) WHERE NOT violates),
inserted AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, measured_at
                                                ORDER BY run_ts, execution_id, called_at, call_id) AS rn FROM rows)
    WHERE rn = 1
), last_run AS (SELECT execution_id FROM inserted ORDER BY run_ts DESC, execution_id DESC LIMIT 1)
SELECT station_id, measured_at, city_name, aqi FROM inserted
WHERE execution_id IN (SELECT execution_id FROM last_run)
ORDER BY measured_at DESC, station_id LIMIT 5
