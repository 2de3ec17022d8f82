-- Every landed country record: whether it is a JSON object, its string codes, the text as given.
WITH p AS (SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j FROM country_feed)
SELECT execution_id, slice, record_no, coalesce(json_type(j) = 'OBJECT', false) AS parsed,
       CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.cca2') = 'VARCHAR' THEN json_extract_string(j, '$.cca2') END AS cca2,
       CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.cca3') = 'VARCHAR' THEN json_extract_string(j, '$.cca3') END AS cca3,
       payload AS payload_text
FROM p
