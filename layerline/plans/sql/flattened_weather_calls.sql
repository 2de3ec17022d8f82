-- Every successful weather call with an object body, flattened: coordinates from the body, place from the request.
WITH c AS (SELECT *, CAST(body AS JSON) AS j FROM api_calls WHERE feed = 'weather' AND ok AND json_valid(body))
SELECT call_id, try_cast(json_extract_string(j, '$.current.time') AS TIMESTAMP) AS measured_at,
       req_country AS country, req_city AS city,
       try_cast(json_extract_string(j, '$.latitude') AS DOUBLE) AS latitude,
       try_cast(json_extract_string(j, '$.longitude') AS DOUBLE) AS longitude,
       try_cast(json_extract_string(j, '$.current.temperature_2m') AS DOUBLE) AS temperature,
       try_cast(json_extract_string(j, '$.current.relative_humidity_2m') AS DOUBLE) AS humidity,
       try_cast(json_extract_string(j, '$.current.precipitation') AS DOUBLE) AS precipitation,
       try_cast(json_extract_string(j, '$.current.wind_speed_10m') AS DOUBLE) AS wind_speed,
       try_cast(json_extract_string(j, '$.current.weather_code') AS INTEGER) AS weather_code
FROM c WHERE json_type(j) = 'OBJECT'
