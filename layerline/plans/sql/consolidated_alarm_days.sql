-- Audited consolidation of the alarm_days extracts: one row per key, the latest extract winning,
-- created_at the key's earliest extract.
WITH valid AS (
    SELECT trim(meter_serial) AS meter_serial, alarm_date AS alarm_date, alarm_types, execution_id, extracted_at
    FROM alarm_days
    WHERE trim(meter_serial) IS NOT NULL AND trim(meter_serial) <> '' AND alarm_date IS NOT NULL
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY meter_serial, alarm_date ORDER BY extracted_at DESC, alarm_types DESC NULLS LAST, alarm_types DESC NULLS LAST, execution_id DESC) AS rn,
           min(extracted_at) OVER (PARTITION BY meter_serial, alarm_date) AS created_at
    FROM valid
)
SELECT meter_serial, alarm_date, alarm_types, created_at, extracted_at AS updated_at, execution_id AS source_execution_id
FROM ranked
WHERE rn = 1
