-- The weather history: loadable rows, the earliest (called_at, call_id) per (time, city).
SELECT measured_at, country, city, latitude, longitude, temperature, humidity, precipitation, wind_speed, weather_code
FROM (SELECT *, row_number() OVER (PARTITION BY measured_at, city ORDER BY called_at, call_id) AS rn
      FROM {usable_weather_rows} u WHERE NOT violates)
WHERE rn = 1
