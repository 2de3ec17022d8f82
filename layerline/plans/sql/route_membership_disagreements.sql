-- (meter, route) pairs where the route lists and the meter master data disagree.
WITH listed AS (
    SELECT DISTINCT trim(s) AS meter_serial, r.route_code FROM {consolidated_routes} r, unnest(r.meter_serials) AS u(s)
    WHERE trim(s) <> ''
), master AS (
    SELECT meter_serial, route_code FROM {consolidated_meters} m WHERE route_code IS NOT NULL
)
SELECT coalesce(l.meter_serial, m.meter_serial) AS meter_serial, coalesce(l.route_code, m.route_code) AS route_code,
       l.meter_serial IS NOT NULL AS in_route_list, m.meter_serial IS NOT NULL AS in_meter_master
FROM listed l FULL OUTER JOIN master m ON l.meter_serial = m.meter_serial AND l.route_code = m.route_code
WHERE (l.meter_serial IS NULL) <> (m.meter_serial IS NULL)
