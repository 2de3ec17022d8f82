-- Audited consolidation of the daily_backflow extracts: one row per key, the latest extract winning,
-- created_at the key's earliest extract.
WITH valid AS (
    SELECT trim(meter_serial) AS meter_serial, date AS date, last_index, backflow_volume, backflow_count, execution_id, extracted_at
    FROM daily_backflow
    WHERE trim(meter_serial) IS NOT NULL AND trim(meter_serial) <> '' AND date IS NOT NULL
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY meter_serial, date ORDER BY extracted_at DESC, backflow_volume DESC NULLS LAST, last_index DESC NULLS LAST, backflow_volume DESC NULLS LAST, backflow_count DESC NULLS LAST, execution_id DESC) AS rn,
           min(extracted_at) OVER (PARTITION BY meter_serial, date) AS created_at
    FROM valid
)
SELECT meter_serial, date, last_index, backflow_volume, backflow_count, created_at, extracted_at AS updated_at, execution_id AS source_execution_id
FROM ranked
WHERE rn = 1
