-- One current row per meter: customer, route, newest reading of any source, alarms and reverse flow.
WITH readings AS (
    SELECT meter_serial, timestamp_utc, index_value, 'telemetry' AS source, 1 AS place FROM {consolidated_meter_telemetry} t
    UNION ALL
    SELECT meter_serial, timestamp_utc, index_value, 'periodic', 2 FROM {consolidated_periodic_indices} p
    UNION ALL
    SELECT meter_serial, timestamp_utc, index_value, 'manual', 3 FROM {consolidated_manual_reads} m
), newest AS (
    SELECT * FROM readings WHERE index_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_serial ORDER BY timestamp_utc DESC, place) = 1
), raised AS (
    SELECT meter_serial, alarm_date, upper(trim(code)) AS alarm_type
    FROM {consolidated_alarm_days} a, unnest(try_cast(try_cast(a.alarm_types AS JSON) AS VARCHAR[])) AS u(code)
    WHERE code IS NOT NULL AND upper(trim(code)) <> ''
    UNION
    SELECT meter_serial, alarm_date, alarm_type FROM {consolidated_radio_alarms} r
), alarms AS (
    SELECT meter_serial, count(*) AS alarms, max(alarm_date) AS last_alarm_date FROM raised GROUP BY 1
), backflow AS (
    SELECT meter_serial, count(*) AS backflow_days, sum(backflow_volume) AS backflow_total
    FROM {consolidated_daily_backflow} b WHERE backflow_volume > 0 GROUP BY 1
)
SELECT m.meter_serial, nullif(trim(m.account_ref), '') AS account_ref, a.account_name, nullif(trim(m.route_code), '') AS route_code, r.route_name,
       n.timestamp_utc AS last_read_at, n.index_value AS last_index, n.source AS last_source,
       coalesce(l.alarms, 0) AS alarms, l.last_alarm_date, coalesce(b.backflow_days, 0) AS backflow_days,
       CAST(coalesce(b.backflow_total, 0) AS DECIMAL(25,3)) AS backflow_total
FROM {consolidated_meters} m
LEFT JOIN {consolidated_accounts} a ON a.account_ref = trim(m.account_ref)
LEFT JOIN {consolidated_routes} r ON r.route_code = trim(m.route_code)
LEFT JOIN newest n ON n.meter_serial = m.meter_serial
LEFT JOIN alarms l ON l.meter_serial = m.meter_serial
LEFT JOIN backflow b ON b.meter_serial = m.meter_serial
