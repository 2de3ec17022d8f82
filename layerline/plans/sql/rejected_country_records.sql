-- Country-slice records that cannot be staged, with the first rejection reason that applies.
WITH parsed AS (
    SELECT execution_id, slice, record_no, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
    FROM country_feed WHERE slice IN ('basic', 'geo', 'culture', 'full')
), judged AS (
    SELECT execution_id, slice, record_no,
           CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'UNPARSABLE'
                WHEN coalesce(json_type(j, '$.cca3'), '') <> 'VARCHAR' THEN 'NO_CODE'
                WHEN json_type(j, '$.name') = 'NULL' THEN 'NULL_NAME'
                WHEN json_type(j, '$.latlng') = 'NULL' THEN 'NULL_LATLNG'
                WHEN json_type(j, '$.flags') = 'NULL' THEN 'NULL_FLAGS' END AS reason
    FROM parsed
)
SELECT * FROM judged WHERE reason IS NOT NULL
