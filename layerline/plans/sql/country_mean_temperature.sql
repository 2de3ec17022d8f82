-- Mean temperature and rows per country of the weather history.
SELECT country, avg(temperature) AS avg_temperature, count(*) AS observations FROM {weather_history} w GROUP BY 1
