-- Codes whose last run's joined population differs from the history before that run.
WITH last_run AS (
    SELECT execution_id FROM {country_joined_runs} j ORDER BY run_ts DESC, execution_id DESC LIMIT 1
), before AS (
    SELECT code_iso3, name_common, population
    FROM (SELECT *, row_number() OVER (PARTITION BY code_iso3 ORDER BY run_ts DESC, execution_id DESC) AS rn
          FROM {country_joined_runs} j WHERE execution_id NOT IN (SELECT execution_id FROM last_run))
    WHERE rn = 1
), staged AS (
    SELECT code_iso3, name_common, population FROM {country_joined_runs} j
    WHERE execution_id IN (SELECT execution_id FROM last_run)
)
SELECT s.code_iso3, s.name_common AS staging_name, b.name_common AS history_name, s.population AS staging_population,
       b.population AS history_population, 'CHANGED' AS status
FROM staged s JOIN before b USING (code_iso3)
WHERE s.population IS NOT NULL AND b.population IS NOT NULL AND s.population <> b.population
