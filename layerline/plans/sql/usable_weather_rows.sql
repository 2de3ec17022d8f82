-- Usable weather observations: typed, rounded half away from zero, with a flag for schema violations.
WITH calls AS (
    SELECT call_id, execution_id, called_at, req_country, req_city, CAST(body AS JSON) AS j
    FROM api_calls
    WHERE feed = 'weather' AND ok AND status = 200 AND json_valid(body)
), typed AS (
    SELECT call_id, execution_id, called_at,
           try_cast(json_extract_string(j, '$.current.time') AS TIMESTAMP) AS measured_at,
           req_country AS country, req_city AS city,
           try_cast(round(try_cast(json_extract_string(j, '$.latitude') AS DECIMAL(38,17)), 6) AS DECIMAL(10,6)) AS latitude,
           try_cast(round(try_cast(json_extract_string(j, '$.longitude') AS DECIMAL(38,17)), 6) AS DECIMAL(10,6)) AS longitude,
           try_cast(round(try_cast(json_extract_string(j, '$.current.temperature_2m') AS DECIMAL(38,17)), 2) AS DECIMAL(5,2)) AS temperature,
           try_cast(round(try_cast(json_extract_string(j, '$.current.relative_humidity_2m') AS DECIMAL(38,17)), 2) AS DECIMAL(5,2)) AS humidity,
           try_cast(round(try_cast(json_extract_string(j, '$.current.precipitation') AS DECIMAL(38,17)), 2) AS DECIMAL(7,2)) AS precipitation,
           try_cast(round(try_cast(json_extract_string(j, '$.current.wind_speed_10m') AS DECIMAL(38,17)), 2) AS DECIMAL(6,2)) AS wind_speed,
           try_cast(round(try_cast(json_extract_string(j, '$.current.weather_code') AS DECIMAL(38,17)), 0) AS INTEGER) AS weather_code,
           (json_extract_string(j, '$.latitude') IS NOT NULL) AS has_latitude,
           (json_extract_string(j, '$.longitude') IS NOT NULL) AS has_longitude,
           (json_extract_string(j, '$.current.temperature_2m') IS NOT NULL) AS has_temperature,
           (json_extract_string(j, '$.current.relative_humidity_2m') IS NOT NULL) AS has_humidity,
           (json_extract_string(j, '$.current.precipitation') IS NOT NULL) AS has_precipitation,
           (json_extract_string(j, '$.current.wind_speed_10m') IS NOT NULL) AS has_wind_speed
    FROM calls
    WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.current.time') IS NOT NULL
)
SELECT *,
       measured_at IS NULL OR city IS NULL
       OR (has_latitude AND latitude IS NULL) OR (has_longitude AND longitude IS NULL)
       OR (has_temperature AND temperature IS NULL) OR (has_humidity AND humidity IS NULL)
       OR (has_precipitation AND precipitation IS NULL) OR (has_wind_speed AND wind_speed IS NULL) AS violates
FROM typed
