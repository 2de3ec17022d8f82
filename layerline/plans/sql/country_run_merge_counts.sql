-- Per country run in order: codes joined, new to the history, updated, and the history size after it.
WITH firsts AS (SELECT code_iso3, arg_min(execution_id, (run_ts, execution_id)) AS first_run FROM {country_joined_runs} j GROUP BY 1),
counts AS (
    SELECT j.execution_id, j.run_ts, count(*) AS combined, count(*) FILTER (WHERE f.first_run = j.execution_id) AS inserted
    FROM {country_joined_runs} j JOIN firsts f USING (code_iso3) GROUP BY 1, 2
)
SELECT execution_id, run_ts, combined, inserted, combined - inserted AS updated,
       CAST(sum(inserted) OVER (ORDER BY run_ts, execution_id) AS BIGINT) AS total
FROM counts
