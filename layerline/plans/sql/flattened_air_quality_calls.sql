-- Every successful air-quality call whose body is an object with object data, flattened and untyped.
WITH c AS (SELECT *, CAST(body AS JSON) AS j FROM api_calls WHERE feed = 'air_quality' AND ok AND json_valid(body))
SELECT call_id, try_cast(json_extract_string(j, '$.data.idx') AS INTEGER) AS station_id,
       json_extract_string(j, '$.data.aqi') AS aqi_text, json_extract_string(j, '$.data.dominentpol') AS dominant_pollutant,
       json_extract_string(j, '$.data.city.name') AS city_name, json_extract_string(j, '$.data.city.url') AS station_url,
       try_cast(json_extract_string(j, '$.data.city.geo[0]') AS DOUBLE) AS latitude,
       try_cast(json_extract_string(j, '$.data.city.geo[1]') AS DOUBLE) AS longitude,
       try_cast(json_extract_string(j, '$.data.iaqi.pm25.v') AS DOUBLE) AS pm25,
       try_cast(json_extract_string(j, '$.data.iaqi.pm10.v') AS DOUBLE) AS pm10,
       try_cast(json_extract_string(j, '$.data.iaqi.o3.v') AS DOUBLE) AS o3,
       try_cast(json_extract_string(j, '$.data.iaqi.no2.v') AS DOUBLE) AS no2,
       try_cast(json_extract_string(j, '$.data.iaqi.so2.v') AS DOUBLE) AS so2,
       try_cast(json_extract_string(j, '$.data.iaqi.co.v') AS DOUBLE) AS co,
       try_cast(json_extract_string(j, '$.data.iaqi.t.v') AS DOUBLE) AS temperature,
       try_cast(json_extract_string(j, '$.data.iaqi.h.v') AS DOUBLE) AS humidity,
       try_cast(json_extract_string(j, '$.data.iaqi.p.v') AS DOUBLE) AS pressure,
       try_cast(json_extract_string(j, '$.data.iaqi.w.v') AS DOUBLE) AS wind_speed,
       json_extract_string(j, '$.data.time.s') AS time_s, json_extract_string(j, '$.data.time.tz') AS time_tz,
       try_cast(json_extract_string(j, '$.data.time.v') AS BIGINT) AS time_v, req_country AS country_code
FROM c WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'OBJECT'
