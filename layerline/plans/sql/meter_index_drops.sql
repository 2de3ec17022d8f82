-- Readings whose index is below the previous non-NULL reading of the same meter.
SELECT meter_serial, timestamp_utc, previous_at, previous_index, index_value, previous_index - index_value AS "drop"
FROM (SELECT meter_serial, timestamp_utc, index_value,
             lag(timestamp_utc) OVER (PARTITION BY meter_serial ORDER BY timestamp_utc) AS previous_at,
             lag(index_value) OVER (PARTITION BY meter_serial ORDER BY timestamp_utc) AS previous_index
      FROM {consolidated_meter_telemetry} t WHERE index_value IS NOT NULL)
WHERE index_value < previous_index
