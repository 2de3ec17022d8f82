-- Each country run's valid basic, geo and culture records (highest record_no per code and slice),
-- inner-joined on cca3, with the run's earliest fetched_at as run_ts. Scalar attributes only.
WITH parsed AS (
    SELECT execution_id, slice, record_no, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
    FROM country_feed WHERE slice IN ('basic', 'geo', 'culture')
), valid AS (
    SELECT * FROM parsed
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.cca3') = 'VARCHAR'
      AND coalesce(json_type(j, '$.name'), '') <> 'NULL' AND coalesce(json_type(j, '$.latlng'), '') <> 'NULL'
      AND coalesce(json_type(j, '$.flags'), '') <> 'NULL'
), latest AS (
    SELECT *, json_extract_string(j, '$.cca3') AS code_iso3
    FROM (SELECT *, row_number() OVER (PARTITION BY execution_id, slice, json_extract_string(j, '$.cca3')
                                        ORDER BY record_no DESC) AS rn FROM valid)
    WHERE rn = 1
), basic AS (
    SELECT execution_id, code_iso3, json_extract_string(j, '$.cca2') AS code_iso2,
           json_extract_string(j, '$.name.common') AS name_common,
           json_extract_string(j, '$.capital[0]') AS first_capital,
           json_extract_string(j, '$.region') AS region, json_extract_string(j, '$.subregion') AS subregion,
           try_cast(round(try_cast(json_extract_string(j, '$.area') AS DECIMAL(38,17)), 2) AS DECIMAL(15,2)) AS area,
           try_cast(json_extract_string(j, '$.population') AS BIGINT) AS population
    FROM latest WHERE slice = 'basic'
), geo AS (
    SELECT execution_id, code_iso3,
           try_cast(round(try_cast(json_extract_string(j, '$.latlng[0]') AS DECIMAL(38,17)), 6) AS DECIMAL(10,6)) AS latitude,
           try_cast(round(try_cast(json_extract_string(j, '$.latlng[1]') AS DECIMAL(38,17)), 6) AS DECIMAL(10,6)) AS longitude,
           try_cast(json_extract_string(j, '$.landlocked') AS BOOLEAN) AS landlocked
    FROM latest WHERE slice = 'geo'
), culture AS (
    SELECT execution_id, code_iso3, json_extract_string(j, '$.ccn3') AS code_numeric,
           coalesce(json_keys(j, '$.languages'), []) AS language_codes,
           try_cast(json_extract_string(j, '$.independent') AS BOOLEAN) AS independent,
           try_cast(json_extract_string(j, '$.unMember') AS BOOLEAN) AS un_member
    FROM latest WHERE slice = 'culture'
), runs AS (
    SELECT execution_id, min(fetched_at) AS run_ts FROM country_feed GROUP BY 1
)
SELECT b.execution_id, r.run_ts, b.code_iso2, b.code_iso3, b.name_common, b.first_capital, b.region, b.subregion,
       b.area, b.population, g.latitude, g.longitude, g.landlocked, c.code_numeric, c.language_codes, c.independent,
       c.un_member
FROM basic b JOIN geo g USING (execution_id, code_iso3) JOIN culture c USING (execution_id, code_iso3)
JOIN runs r USING (execution_id)
