-- The ten newest rows, from 2025-12-01 minus 7 days on, of the station with most history rows.
WITH busiest AS (
    SELECT station_id FROM {air_quality_history} h GROUP BY 1 ORDER BY count(*) DESC, station_id LIMIT 1
)
SELECT station_id, measured_at, aqi, pm25 FROM {air_quality_history} h
WHERE station_id IN (SELECT station_id FROM busiest) AND measured_at >= TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 7 DAY
ORDER BY measured_at DESC LIMIT 10
