-- The newest consolidated reading of every meter.
SELECT meter_serial, timestamp_utc, index_value
FROM (SELECT *, row_number() OVER (PARTITION BY meter_serial ORDER BY timestamp_utc DESC) AS rn
      FROM {consolidated_meter_telemetry} t)
WHERE rn = 1
