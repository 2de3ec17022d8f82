-- Loadable air-quality rows applied as corrections: the latest (called_at, call_id) per (station, time).
SELECT measured_at, station_id, city_name, country_code, latitude, longitude, aqi, dominant_pollutant,
       pm25, pm10, o3, no2, so2, co, temperature, humidity, pressure, wind_speed
FROM (SELECT *, row_number() OVER (PARTITION BY station_id, measured_at ORDER BY called_at DESC, call_id DESC) AS rn
      FROM {usable_air_quality_rows} u WHERE NOT violates)
WHERE rn = 1
