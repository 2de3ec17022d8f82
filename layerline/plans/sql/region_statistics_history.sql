-- Region statistics of every run's region responses (zeros for a region without records), upserted
-- in run order into a versioned history: the last run's figures, runs as version.
WITH slices(slice, region) AS (
    VALUES ('region:africa', 'africa'), ('region:americas', 'americas'), ('region:asia', 'asia'),
           ('region:europe', 'europe'), ('region:oceania', 'oceania')
), runs AS (
    SELECT execution_id, min(fetched_at) AS run_ts FROM country_feed GROUP BY 1
), region_runs AS (
    SELECT DISTINCT execution_id FROM country_feed WHERE slice IN (SELECT slice FROM slices)
), records AS (
    SELECT f.execution_id, s.region, CAST(f.payload AS JSON) AS j
    FROM country_feed f JOIN slices s USING (slice)
    WHERE json_valid(f.payload) AND json_type(CAST(f.payload AS JSON)) = 'OBJECT'
      AND json_extract_string(CAST(f.payload AS JSON), '$.cca3') IS NOT NULL
), stats AS (
    SELECT execution_id, region, count(*) AS n,
           coalesce(sum(try_cast(json_extract_string(j, '$.population') AS BIGINT)), 0) AS total_population,
           coalesce(sum(try_cast(json_extract_string(j, '$.area') AS DECIMAL(38,17))), 0) AS total_area,
           count(*) FILTER (WHERE try_cast(json_extract_string(j, '$.landlocked') AS BOOLEAN)) AS landlocked_count,
           count(*) FILTER (WHERE try_cast(json_extract_string(j, '$.independent') AS BOOLEAN)) AS independent_count,
           count(*) FILTER (WHERE try_cast(json_extract_string(j, '$.unMember') AS BOOLEAN)) AS un_member_count
    FROM records GROUP BY 1, 2
), per_run AS (
    SELECT g.execution_id, r.run_ts, g.region, coalesce(s.n, 0) AS n, coalesce(s.total_population, 0) AS total_population,
           coalesce(s.total_area, 0) AS total_area, coalesce(s.landlocked_count, 0) AS landlocked_count,
           coalesce(s.independent_count, 0) AS independent_count, coalesce(s.un_member_count, 0) AS un_member_count
    FROM (SELECT execution_id, region FROM region_runs, slices) g
    LEFT JOIN stats s USING (execution_id, region) JOIN runs r USING (execution_id)
)
SELECT region, CAST(n AS INTEGER) AS total_countries, CAST(total_population AS BIGINT) AS total_population,
       CAST(coalesce(round(round(CAST(total_population AS DECIMAL(20,0)) / CAST(nullif(n, 0) AS DECIMAL(10,0)), 2), 0), 0) AS BIGINT) AS avg_population,
       CAST(round(total_area, 2) AS DECIMAL(15,2)) AS total_area, CAST(landlocked_count AS INTEGER) AS landlocked_count,
       CAST(independent_count AS INTEGER) AS independent_count, CAST(un_member_count AS INTEGER) AS un_member_count,
       first_loaded_at, last_updated_at, version
FROM (SELECT *, row_number() OVER (PARTITION BY region ORDER BY run_ts DESC, execution_id DESC) AS rn,
             min(run_ts) OVER (PARTITION BY region) AS first_loaded_at, max(run_ts) OVER (PARTITION BY region) AS last_updated_at,
             CAST(count(*) OVER (PARTITION BY region) AS INTEGER) AS version
      FROM per_run)
WHERE rn = 1
