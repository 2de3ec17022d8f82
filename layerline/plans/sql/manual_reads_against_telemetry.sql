-- Each consolidated manual read beside the latest telemetry reading of the same meter at or before it.
SELECT m.meter_serial, m.timestamp_utc AS read_at, m.index_value AS manual_index,
       t.timestamp_utc AS telemetry_at, t.index_value AS telemetry_index,
       m.index_value - t.index_value AS difference
FROM {consolidated_manual_reads} m
ASOF LEFT JOIN {consolidated_meter_telemetry} t
  ON m.meter_serial = t.meter_serial AND m.timestamp_utc >= t.timestamp_utc
