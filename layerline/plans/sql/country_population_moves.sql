-- Codes whose population moved by more than 3% since the code's previous joined run.
SELECT execution_id, code_iso3, old_population, new_population,
       CAST(new_population - old_population AS DOUBLE) / old_population AS change
FROM (SELECT execution_id, code_iso3, population AS new_population,
             lag(population) OVER (PARTITION BY code_iso3 ORDER BY run_ts, execution_id) AS old_population,
             lag(execution_id) OVER (PARTITION BY code_iso3 ORDER BY run_ts, execution_id) AS previous_run
      FROM {country_joined_runs} j)
WHERE previous_run IS NOT NULL AND old_population IS NOT NULL AND old_population <> 0 AND new_population IS NOT NULL
  AND abs(CAST(new_population - old_population AS DOUBLE) / old_population) > 0.03
