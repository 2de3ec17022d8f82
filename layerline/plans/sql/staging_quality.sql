-- Per meter staging table: rows, NULL or empty key parts, repeated keys, history rows.
SELECT 'meter_telemetry' AS table_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE NOT key_ok), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE key_ok AND n > 1) AS duplicate_keys, count(*) FILTER (WHERE key_ok) AS history_rows
FROM (SELECT trim(meter_serial) AS meter_serial, timestamp_utc AS timestamp_utc, (trim(meter_serial) IS NOT NULL AND trim(meter_serial) <> '' AND timestamp_utc IS NOT NULL) AS key_ok, count(*) AS n FROM meter_telemetry GROUP BY ALL)
UNION ALL
SELECT 'periodic_indices' AS table_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE NOT key_ok), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE key_ok AND n > 1) AS duplicate_keys, count(*) FILTER (WHERE key_ok) AS history_rows
FROM (SELECT trim(meter_serial) AS meter_serial, timestamp_utc AS timestamp_utc, (trim(meter_serial) IS NOT NULL AND trim(meter_serial) <> '' AND timestamp_utc IS NOT NULL) AS key_ok, count(*) AS n FROM periodic_indices GROUP BY ALL)
UNION ALL
SELECT 'daily_backflow' AS table_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE NOT key_ok), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE key_ok AND n > 1) AS duplicate_keys, count(*) FILTER (WHERE key_ok) AS history_rows
FROM (SELECT trim(meter_serial) AS meter_serial, date AS date, (trim(meter_serial) IS NOT NULL AND trim(meter_serial) <> '' AND date IS NOT NULL) AS key_ok, count(*) AS n FROM daily_backflow GROUP BY ALL)
UNION ALL
SELECT 'alarm_days' AS table_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE NOT key_ok), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE key_ok AND n > 1) AS duplicate_keys, count(*) FILTER (WHERE key_ok) AS history_rows
FROM (SELECT trim(meter_serial) AS meter_serial, alarm_date AS alarm_date, (trim(meter_serial) IS NOT NULL AND trim(meter_serial) <> '' AND alarm_date IS NOT NULL) AS key_ok, count(*) AS n FROM alarm_days GROUP BY ALL)
UNION ALL
SELECT 'radio_alarms' AS table_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE NOT key_ok), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE key_ok AND n > 1) AS duplicate_keys, count(*) FILTER (WHERE key_ok) AS history_rows
FROM (SELECT trim(meter_serial) AS meter_serial, alarm_date AS alarm_date, upper(trim(alarm_type)) AS alarm_type, (trim(meter_serial) IS NOT NULL AND trim(meter_serial) <> '' AND alarm_date IS NOT NULL AND upper(trim(alarm_type)) IS NOT NULL AND upper(trim(alarm_type)) <> '') AS key_ok, count(*) AS n FROM radio_alarms GROUP BY ALL)
UNION ALL
SELECT 'manual_reads' AS table_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE NOT key_ok), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE key_ok AND n > 1) AS duplicate_keys, count(*) FILTER (WHERE key_ok) AS history_rows
FROM (SELECT trim(meter_serial) AS meter_serial, timestamp_utc AS timestamp_utc, (trim(meter_serial) IS NOT NULL AND trim(meter_serial) <> '' AND timestamp_utc IS NOT NULL) AS key_ok, count(*) AS n FROM manual_reads GROUP BY ALL)
UNION ALL
SELECT 'meters' AS table_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE NOT key_ok), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE key_ok AND n > 1) AS duplicate_keys, count(*) FILTER (WHERE key_ok) AS history_rows
FROM (SELECT trim(meter_serial) AS meter_serial, (trim(meter_serial) IS NOT NULL AND trim(meter_serial) <> '') AS key_ok, count(*) AS n FROM meters GROUP BY ALL)
UNION ALL
SELECT 'accounts' AS table_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE NOT key_ok), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE key_ok AND n > 1) AS duplicate_keys, count(*) FILTER (WHERE key_ok) AS history_rows
FROM (SELECT trim(account_ref) AS account_ref, (trim(account_ref) IS NOT NULL AND trim(account_ref) <> '') AS key_ok, count(*) AS n FROM accounts GROUP BY ALL)
UNION ALL
SELECT 'routes' AS table_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE NOT key_ok), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE key_ok AND n > 1) AS duplicate_keys, count(*) FILTER (WHERE key_ok) AS history_rows
FROM (SELECT trim(route_code) AS route_code, (trim(route_code) IS NOT NULL AND trim(route_code) <> '') AS key_ok, count(*) AS n FROM routes GROUP BY ALL)
