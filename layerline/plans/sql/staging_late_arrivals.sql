-- Per meter table and whole days of delay from a row's own time to its extract: staged rows.
SELECT 'meter_telemetry' AS table_name, CAST(floor((epoch_us(extracted_at) - epoch_us(timestamp_utc)) / 86400000000.0) AS INTEGER) AS delay_days, count(*) AS rows
FROM meter_telemetry WHERE timestamp_utc IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'periodic_indices', CAST(floor((epoch_us(extracted_at) - epoch_us(timestamp_utc)) / 86400000000.0) AS INTEGER), count(*)
FROM periodic_indices WHERE timestamp_utc IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'daily_backflow', CAST(floor((epoch_us(extracted_at) - epoch_us(CAST(date AS TIMESTAMP))) / 86400000000.0) AS INTEGER), count(*)
FROM daily_backflow WHERE date IS NOT NULL GROUP BY 1, 2
