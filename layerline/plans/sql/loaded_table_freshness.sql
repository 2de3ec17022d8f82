-- Row count and latest load time of the country, air-quality, weather and telemetry histories.
SELECT 'countries' AS label, count(*) AS rows, max(last_updated_at) AS latest FROM {country_history_scalars} c
UNION ALL SELECT 'air_quality', count(*), max(measured_at) FROM {air_quality_history} a
UNION ALL SELECT 'weather', count(*), max(measured_at) FROM {weather_history} w
UNION ALL SELECT 'telemetry', count(*), max(updated_at) FROM {consolidated_meter_telemetry} t
