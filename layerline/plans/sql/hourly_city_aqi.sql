-- Per city and hour of the air-quality history: mean AQI and rows.
SELECT city_name, date_trunc('hour', measured_at) AS hour, avg(aqi) AS avg_aqi, count(*) AS measurements
FROM {air_quality_history} h GROUP BY 1, 2
