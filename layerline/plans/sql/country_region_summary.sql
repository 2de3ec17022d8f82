-- Per region value as stored: rows, population sum, maximum and mean, mean area.
SELECT region, count(*) AS countries, CAST(sum(population) AS BIGINT) AS population_sum, max(population) AS population_max,
       avg(population) AS population_avg, avg(area) AS area_avg
FROM {country_history_scalars} h GROUP BY 1
