-- Usable air-quality measurements in the 18 history columns, one row per surviving call.
SELECT call_id, measured_at, station_id, city_name, country_code, latitude, longitude, aqi, dominant_pollutant,
       pm25, pm10, o3, no2, so2, co, temperature, humidity, pressure, wind_speed
FROM {usable_air_quality_rows} u
