-- Monthly consumption per known account, meters assigned by their current account.
SELECT m.account_ref, CAST(date_trunc('month', d.fecha) AS DATE) AS month, count(DISTINCT d.meter_serial) AS meters,
       CAST(sum(d.consumo_dia) AS BIGINT) AS consumption
FROM {daily_meter_consumption} d
JOIN {consolidated_meters} m ON d.meter_serial = m.meter_serial
WHERE m.account_ref IN (SELECT account_ref FROM {consolidated_accounts} a)
GROUP BY 1, 2
