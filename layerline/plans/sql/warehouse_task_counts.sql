-- What each task of each run does when all runs are loaded in order into an empty warehouse.
WITH country_runs AS (
    SELECT execution_id, min(fetched_at) AS run_ts FROM country_feed GROUP BY 1
), slices(slice, task, own) AS (
    VALUES ('basic', 'get_countries_basic', '$.name'), ('geo', 'get_countries_geo', '$.latlng'), ('culture', 'get_countries_culture', '$.flags')
), staged AS (
    SELECT execution_id, task, count(*) AS staged
    FROM country_feed f JOIN slices s USING (slice)
    WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT' AND json_type(CAST(payload AS JSON), '$.cca3') = 'VARCHAR'
      AND coalesce(json_type(CAST(payload AS JSON), own), '') <> 'NULL'
    GROUP BY 1, 2
), merged AS (
    SELECT * FROM {country_run_merge_counts} m
), regions AS (
    SELECT execution_id, row_number() OVER (ORDER BY run_ts, execution_id) AS n FROM country_runs
), call_runs AS (
    SELECT execution_id, min(called_at) AS run_ts FROM api_calls GROUP BY 1
), measured AS (
    SELECT 'get_air_quality' AS task, execution_id, CAST(station_id AS VARCHAR) AS who, measured_at FROM {usable_air_quality_rows} a WHERE NOT violates
    UNION ALL
    SELECT 'get_weather', execution_id, city, measured_at FROM {usable_weather_rows} w WHERE NOT violates
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY task, who, measured_at ORDER BY run_ts, execution_id) AS n FROM measured JOIN call_runs USING (execution_id)
), appended AS (
    SELECT t.task, r.execution_id, r.run_ts, count(n) AS staged, count(*) FILTER (WHERE n = 1) AS inserted
    FROM call_runs r CROSS JOIN (VALUES ('get_air_quality'), ('get_weather')) t(task)
    LEFT JOIN numbered m ON m.task = t.task AND m.execution_id = r.execution_id GROUP BY 1, 2, 3
), tasks AS (
    SELECT r.execution_id, s.task, coalesce(staged, 0) AS staged, NULL AS inserted, NULL AS updated, NULL AS duplicates, NULL AS total
    FROM country_runs r CROSS JOIN slices s LEFT JOIN staged g ON g.execution_id = r.execution_id AND g.task = s.task
    UNION ALL
    SELECT r.execution_id, 'merge_countries_to_th', coalesce(combined, 0), coalesce(inserted, 0), coalesce(updated, 0), NULL,
           CAST(sum(coalesce(inserted, 0)) OVER (ORDER BY r.run_ts, r.execution_id) AS BIGINT)
    FROM country_runs r LEFT JOIN merged m USING (execution_id)
    UNION ALL
    SELECT execution_id, 'get_regions_stats', 5, CASE WHEN n = 1 THEN 5 ELSE 0 END, CASE WHEN n = 1 THEN 0 ELSE 5 END, NULL, 5 FROM regions
    UNION ALL
    SELECT execution_id, task, staged, inserted, NULL, staged - inserted,
           CAST(sum(inserted) OVER (PARTITION BY task ORDER BY run_ts, execution_id) AS BIGINT) FROM appended
)
SELECT execution_id, task, CASE WHEN staged = 0 THEN 'NO_DATA' ELSE 'SUCCESS' END AS status, staged, inserted, updated, duplicates, total FROM tasks
