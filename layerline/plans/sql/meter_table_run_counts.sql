-- Per meter extract table and run, applied in order of earliest extract: rows, rejected rows, keys, new and known keys, total.
WITH staged AS (
    SELECT 'meter_telemetry' AS table_name, execution_id, extracted_at, nullif(trim(meter_serial), '') AS k1, CAST(timestamp_utc AS VARCHAR) AS k2, '-' AS k3 FROM meter_telemetry
    UNION ALL
    SELECT 'periodic_indices' AS table_name, execution_id, extracted_at, nullif(trim(meter_serial), '') AS k1, CAST(timestamp_utc AS VARCHAR) AS k2, '-' AS k3 FROM periodic_indices
    UNION ALL
    SELECT 'manual_reads' AS table_name, execution_id, extracted_at, nullif(trim(meter_serial), '') AS k1, CAST(timestamp_utc AS VARCHAR) AS k2, '-' AS k3 FROM manual_reads
    UNION ALL
    SELECT 'daily_backflow' AS table_name, execution_id, extracted_at, nullif(trim(meter_serial), '') AS k1, CAST(date AS VARCHAR) AS k2, '-' AS k3 FROM daily_backflow
    UNION ALL
    SELECT 'alarm_days' AS table_name, execution_id, extracted_at, nullif(trim(meter_serial), '') AS k1, CAST(alarm_date AS VARCHAR) AS k2, '-' AS k3 FROM alarm_days
    UNION ALL
    SELECT 'radio_alarms' AS table_name, execution_id, extracted_at, nullif(trim(meter_serial), '') AS k1, CAST(alarm_date AS VARCHAR) AS k2, nullif(upper(trim(alarm_type)), '') AS k3 FROM radio_alarms
    UNION ALL
    SELECT 'meters' AS table_name, execution_id, extracted_at, nullif(trim(meter_serial), '') AS k1, '-' AS k2, '-' AS k3 FROM meters
    UNION ALL
    SELECT 'accounts' AS table_name, execution_id, extracted_at, nullif(trim(account_ref), '') AS k1, '-' AS k2, '-' AS k3 FROM accounts
    UNION ALL
    SELECT 'routes' AS table_name, execution_id, extracted_at, nullif(trim(route_code), '') AS k1, '-' AS k2, '-' AS k3 FROM routes
), runs AS (
    SELECT table_name, execution_id, min(extracted_at) AS run_ts, count(*) AS staged_rows,
           count(*) FILTER (WHERE k1 IS NULL OR k2 IS NULL OR k3 IS NULL) AS rejected_rows
    FROM staged GROUP BY 1, 2
), keys AS (
    SELECT DISTINCT table_name, execution_id, run_ts, k1, k2, k3 FROM staged JOIN runs USING (table_name, execution_id)
    WHERE k1 IS NOT NULL AND k2 IS NOT NULL AND k3 IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, k1, k2, k3 ORDER BY run_ts, execution_id) AS n FROM keys
), counts AS (
    SELECT table_name, execution_id, count(*) AS staged_keys, count(*) FILTER (WHERE n = 1) AS inserted FROM numbered GROUP BY 1, 2
)
SELECT table_name, execution_id, staged_rows, rejected_rows, coalesce(staged_keys, 0) AS staged_keys, coalesce(inserted, 0) AS inserted,
       coalesce(staged_keys - inserted, 0) AS updated,
       CAST(sum(coalesce(inserted, 0)) OVER (PARTITION BY table_name ORDER BY run_ts, execution_id) AS BIGINT) AS total
FROM runs LEFT JOIN counts USING (table_name, execution_id)
