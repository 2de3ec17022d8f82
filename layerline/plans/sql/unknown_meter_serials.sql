-- References to meters absent from the consolidated meter master data, per source.
WITH known AS (SELECT meter_serial FROM {consolidated_meters} m),
refs AS (
    SELECT 'telemetry' AS source, meter_serial FROM {consolidated_meter_telemetry} t
    UNION ALL SELECT 'periodic', meter_serial FROM {consolidated_periodic_indices} p
    UNION ALL SELECT 'backflow', meter_serial FROM {consolidated_daily_backflow} b
    UNION ALL SELECT DISTINCT 'route', route_code || chr(0) || trim(s) FROM {consolidated_routes} r, unnest(r.meter_serials) AS u(s)
        WHERE trim(s) <> ''
)
SELECT source, CASE WHEN source = 'route' THEN split_part(meter_serial, chr(0), 2) ELSE meter_serial END AS meter_serial,
       count(*) AS rows
FROM refs
WHERE CASE WHEN source = 'route' THEN split_part(meter_serial, chr(0), 2) ELSE meter_serial END
      NOT IN (SELECT meter_serial FROM known)
GROUP BY 1, 2
