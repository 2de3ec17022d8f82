-- Daily consumption rolled up per current route of each meter (NULL for no or unknown route).
SELECT m.route_code, d.fecha, count(*) AS meters, CAST(sum(d.consumo_dia) AS BIGINT) AS consumption
FROM {daily_meter_consumption} d
LEFT JOIN {consolidated_meters} m ON d.meter_serial = m.meter_serial
GROUP BY 1, 2
