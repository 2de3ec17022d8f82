-- Consolidated meter-days with reverse-flow volume above 10, with their severity.
SELECT meter_serial, date, backflow_volume,
       CASE WHEN backflow_volume > 100 THEN 'CRÍTICO' WHEN backflow_volume > 10 THEN 'ALTO' ELSE 'BAJO' END AS severidad
FROM {consolidated_daily_backflow} b WHERE backflow_volume > 10
