-- Per meter and day of the consolidated telemetry: readings, minimum and maximum index, their difference.
SELECT meter_serial, CAST(timestamp_utc AS DATE) AS fecha, count(*) AS num_lecturas,
       min(index_value) AS index_inicio, max(index_value) AS index_fin,
       max(index_value) - min(index_value) AS consumo_dia,
       min(timestamp_utc) AS primera_lectura, max(timestamp_utc) AS ultima_lectura
FROM {consolidated_meter_telemetry} t
GROUP BY 1, 2
