-- Every NOT NULL, precision and length violation of the usable air-quality rows.
WITH u AS (SELECT * FROM {usable_air_quality_rows} r)
SELECT call_id, 'station_id' AS column_name, 'NOT_NULL' AS rule FROM u WHERE station_id IS NULL
UNION ALL
SELECT call_id, 'measured_at', 'NOT_NULL' FROM u WHERE measured_at IS NULL
UNION ALL
SELECT call_id, 'latitude', 'PRECISION' FROM u WHERE has_latitude AND latitude IS NULL
UNION ALL
SELECT call_id, 'longitude', 'PRECISION' FROM u WHERE has_longitude AND longitude IS NULL
UNION ALL
SELECT call_id, 'pm25', 'PRECISION' FROM u WHERE has_pm25 AND pm25 IS NULL
UNION ALL
SELECT call_id, 'pm10', 'PRECISION' FROM u WHERE has_pm10 AND pm10 IS NULL
UNION ALL
SELECT call_id, 'o3', 'PRECISION' FROM u WHERE has_o3 AND o3 IS NULL
UNION ALL
SELECT call_id, 'no2', 'PRECISION' FROM u WHERE has_no2 AND no2 IS NULL
UNION ALL
SELECT call_id, 'so2', 'PRECISION' FROM u WHERE has_so2 AND so2 IS NULL
UNION ALL
SELECT call_id, 'co', 'PRECISION' FROM u WHERE has_co AND co IS NULL
UNION ALL
SELECT call_id, 'temperature', 'PRECISION' FROM u WHERE has_temperature AND temperature IS NULL
UNION ALL
SELECT call_id, 'humidity', 'PRECISION' FROM u WHERE has_humidity AND humidity IS NULL
UNION ALL
SELECT call_id, 'pressure', 'PRECISION' FROM u WHERE has_pressure AND pressure IS NULL
UNION ALL
SELECT call_id, 'wind_speed', 'PRECISION' FROM u WHERE has_wind_speed AND wind_speed IS NULL
UNION ALL
SELECT call_id, 'dominant_pollutant', 'LENGTH' FROM u WHERE length(dominant_pollutant) > 10
UNION ALL
SELECT call_id, 'city_name', 'LENGTH' FROM u WHERE length(city_name) > 100
