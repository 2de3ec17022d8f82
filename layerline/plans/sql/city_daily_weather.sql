-- Per city and UTC day of the weather history: temperature range and mean, total precipitation.
SELECT city, CAST(measured_at AS DATE) AS day, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature, CAST(sum(precipitation) AS DECIMAL(17,2)) AS precipitation_total,
       count(*) AS observations
FROM {weather_history} w GROUP BY 1, 2
