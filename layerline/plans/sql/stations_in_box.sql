-- Stations inside latitude 30..60 and longitude -20..40, edges included.
SELECT station_id, latitude, longitude FROM {air_quality_stations} s
WHERE latitude BETWEEN 30 AND 60 AND longitude BETWEEN -20 AND 40
