-- Consolidated meter-days with reverse flow, labelled by severity.
SELECT meter_serial, date, last_index, backflow_volume, backflow_count,
       CASE WHEN backflow_volume > 100 THEN 'CRÍTICO' WHEN backflow_volume > 10 THEN 'ALTO' ELSE 'BAJO' END AS severidad
FROM {consolidated_daily_backflow} b
WHERE backflow_volume > 0
