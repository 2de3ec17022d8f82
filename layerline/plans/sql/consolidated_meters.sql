-- Audited consolidation of the meters extracts: one row per key, the latest extract winning,
-- created_at the key's earliest extract.
WITH valid AS (
    SELECT trim(meter_serial) AS meter_serial, account_ref, format, units, collection_method, installation_date, route_code, raw_data, execution_id, extracted_at
    FROM meters
    WHERE trim(meter_serial) IS NOT NULL AND trim(meter_serial) <> ''
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY meter_serial ORDER BY extracted_at DESC, raw_data DESC NULLS LAST, account_ref DESC NULLS LAST, format DESC NULLS LAST, units DESC NULLS LAST, collection_method DESC NULLS LAST, installation_date DESC NULLS LAST, route_code DESC NULLS LAST, raw_data DESC NULLS LAST, execution_id DESC) AS rn,
           min(extracted_at) OVER (PARTITION BY meter_serial) AS created_at
    FROM valid
)
SELECT meter_serial, account_ref, format, units, collection_method, installation_date, route_code, raw_data, created_at, extracted_at AS updated_at, execution_id AS source_execution_id
FROM ranked
WHERE rn = 1
