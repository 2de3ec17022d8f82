-- Per feed and day of the landed calls: outcomes, retries and latency.
SELECT feed, CAST(called_at AS DATE) AS day, count(*) AS calls, count(*) FILTER (WHERE NOT ok) AS failures,
       count(*) FILTER (WHERE status = 0) AS transport_failures, count(*) FILTER (WHERE attempts > 1) AS retried,
       avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM api_calls
GROUP BY 1, 2
