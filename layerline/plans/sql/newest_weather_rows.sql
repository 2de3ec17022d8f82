-- The ten newest weather rows, ties by city.
SELECT city, measured_at, temperature, humidity FROM {weather_history} w ORDER BY measured_at DESC, city LIMIT 10
