-- Per country, mean and worst AQI from 2025-12-01 minus 30 days on.
SELECT country_code, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, count(*) AS measurements
FROM {air_quality_history} h WHERE measured_at >= TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 30 DAY GROUP BY 1
