-- Air-quality rows with the name, region and population of their country (smallest ISO3 per ISO2).
WITH dim AS (
    SELECT code_iso2, name_common, region, population
    FROM (SELECT *, row_number() OVER (PARTITION BY code_iso2 ORDER BY code_iso3) AS rn FROM {country_history_scalars} h)
    WHERE rn = 1
)
SELECT a.station_id, a.measured_at, a.aqi, d.name_common, d.region, d.population
FROM {air_quality_history} a LEFT JOIN dim d ON a.country_code = d.code_iso2
