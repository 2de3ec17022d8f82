-- Audited consolidation of the radio_alarms extracts: one row per key, the latest extract winning,
-- created_at the key's earliest extract.
WITH valid AS (
    SELECT trim(meter_serial) AS meter_serial, alarm_date AS alarm_date, upper(trim(alarm_type)) AS alarm_type, alarm_description, execution_id, extracted_at
    FROM radio_alarms
    WHERE trim(meter_serial) IS NOT NULL AND trim(meter_serial) <> '' AND alarm_date IS NOT NULL AND upper(trim(alarm_type)) IS NOT NULL AND upper(trim(alarm_type)) <> ''
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY meter_serial, alarm_date, alarm_type ORDER BY extracted_at DESC, length(alarm_description) DESC NULLS LAST, alarm_description DESC NULLS LAST, execution_id DESC) AS rn,
           min(extracted_at) OVER (PARTITION BY meter_serial, alarm_date, alarm_type) AS created_at
    FROM valid
)
SELECT meter_serial, alarm_date, alarm_type, alarm_description, created_at, extracted_at AS updated_at, execution_id AS source_execution_id
FROM ranked
WHERE rn = 1
