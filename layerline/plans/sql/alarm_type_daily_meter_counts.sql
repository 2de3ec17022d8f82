-- Per day and alarm code, distinct meters raising it over both alarm sources, and the source.
WITH lists AS (
    SELECT DISTINCT meter_serial, alarm_date, upper(trim(code)) AS alarm_type, 1 AS src
    FROM {consolidated_alarm_days} a, unnest(try_cast(try_cast(a.alarm_types AS JSON) AS VARCHAR[])) AS u(code)
    WHERE code IS NOT NULL AND upper(trim(code)) <> ''
), radio AS (
    SELECT DISTINCT meter_serial, alarm_date, alarm_type, 2 AS src FROM {consolidated_radio_alarms} r
), per_meter AS (
    SELECT alarm_date, alarm_type, meter_serial, bit_or(src) AS src FROM (SELECT * FROM lists UNION ALL SELECT * FROM radio)
    GROUP BY 1, 2, 3
)
SELECT alarm_date, alarm_type, count(*) AS meters,
       CASE bit_or(src) WHEN 3 THEN 'both' WHEN 1 THEN 'list' ELSE 'radio' END AS source
FROM per_meter
GROUP BY 1, 2
