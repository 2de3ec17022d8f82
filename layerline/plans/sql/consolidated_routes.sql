-- Audited consolidation of the routes extracts: one row per key, the latest extract winning,
-- created_at the key's earliest extract.
WITH valid AS (
    SELECT trim(route_code) AS route_code, route_name, meter_serials, raw_data, execution_id, extracted_at
    FROM routes
    WHERE trim(route_code) IS NOT NULL AND trim(route_code) <> ''
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY route_code ORDER BY extracted_at DESC, raw_data DESC NULLS LAST, route_name DESC NULLS LAST, meter_serials DESC NULLS LAST, raw_data DESC NULLS LAST, execution_id DESC) AS rn,
           min(extracted_at) OVER (PARTITION BY route_code) AS created_at
    FROM valid
)
SELECT route_code, route_name, meter_serials, raw_data, created_at, extracted_at AS updated_at, execution_id AS source_execution_id
FROM ranked
WHERE rn = 1
