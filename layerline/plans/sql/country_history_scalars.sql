-- The versioned country history after every run: the last run's attributes, runs as version.
SELECT code_iso2, code_iso3, name_common, first_capital, region, subregion, area, population, latitude, longitude,
       landlocked, code_numeric, language_codes, independent, un_member, first_loaded_at, last_updated_at, version
FROM (SELECT *, row_number() OVER (PARTITION BY code_iso3 ORDER BY run_ts DESC, execution_id DESC) AS rn,
             min(run_ts) OVER (PARTITION BY code_iso3) AS first_loaded_at,
             max(run_ts) OVER (PARTITION BY code_iso3) AS last_updated_at,
             CAST(count(*) OVER (PARTITION BY code_iso3) AS INTEGER) AS version
      FROM {country_joined_runs} j)
WHERE rn = 1
