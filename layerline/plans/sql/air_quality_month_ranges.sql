-- Per month of the air-quality history: its first instant, the next month's first instant, rows.
SELECT CAST(date_trunc('month', measured_at) AS TIMESTAMP) AS range_start,
       CAST(date_trunc('month', measured_at) + INTERVAL 1 MONTH AS TIMESTAMP) AS range_end, count(*) AS rows
FROM {air_quality_history} h GROUP BY 1, 2
