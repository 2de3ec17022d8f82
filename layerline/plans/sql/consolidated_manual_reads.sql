-- Audited consolidation of the manual_reads extracts: one row per key, the latest extract winning,
-- created_at the key's earliest extract.
WITH valid AS (
    SELECT trim(meter_serial) AS meter_serial, timestamp_utc AS timestamp_utc, timestamp_iso, index_value, comment, execution_id, extracted_at
    FROM manual_reads
    WHERE trim(meter_serial) IS NOT NULL AND trim(meter_serial) <> '' AND timestamp_utc IS NOT NULL
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY meter_serial, timestamp_utc ORDER BY extracted_at DESC, index_value DESC NULLS LAST, timestamp_iso DESC NULLS LAST, index_value DESC NULLS LAST, comment DESC NULLS LAST, execution_id DESC) AS rn,
           min(extracted_at) OVER (PARTITION BY meter_serial, timestamp_utc) AS created_at
    FROM valid
)
SELECT meter_serial, timestamp_utc, timestamp_iso, index_value, comment, created_at, extracted_at AS updated_at, execution_id AS source_execution_id
FROM ranked
WHERE rn = 1
