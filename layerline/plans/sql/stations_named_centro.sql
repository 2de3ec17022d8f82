-- Stations whose name contains 'centro', ignoring case.
SELECT station_id, city_name FROM {air_quality_stations} s WHERE lower(city_name) LIKE '%centro%'
