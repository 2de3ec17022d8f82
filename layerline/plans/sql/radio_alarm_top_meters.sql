-- The 20 meters with most consolidated radio alarms.
SELECT meter_serial, count(*) AS alarms
FROM {consolidated_radio_alarms} r
GROUP BY 1
ORDER BY alarms DESC, meter_serial
LIMIT 20
