-- Per meter, reverse-flow days on or after 2025-12-01 minus 7 days.
SELECT meter_serial, count(*) AS dias_con_backflow, CAST(sum(backflow_volume) AS DECIMAL(25,3)) AS backflow_total,
       CAST(sum(backflow_count) AS BIGINT) AS eventos_total, max(backflow_volume) AS backflow_maximo,
       max(date) AS ultima_fecha
FROM {consolidated_daily_backflow} b
WHERE backflow_volume > 0 AND date >= DATE '2025-12-01' - INTERVAL 7 DAY
GROUP BY 1
