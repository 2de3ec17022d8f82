-- Consecutive readings of a meter more than 24 hours apart.
SELECT meter_serial, gap_start, timestamp_utc AS gap_end,
       (epoch_us(timestamp_utc) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours_len
FROM (SELECT meter_serial, timestamp_utc,
             lag(timestamp_utc) OVER (PARTITION BY meter_serial ORDER BY timestamp_utc) AS gap_start
      FROM {consolidated_meter_telemetry} t)
WHERE (epoch_us(timestamp_utc) - epoch_us(gap_start)) / 3600000000.0 > 24
