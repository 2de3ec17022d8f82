-- Usable air-quality measurements: typed, rounded half away from zero, with a flag for schema violations.
WITH calls AS (
    SELECT call_id, execution_id, called_at, req_country, CAST(body AS JSON) AS j
    FROM api_calls
    WHERE feed = 'air_quality' AND ok AND status = 200 AND json_valid(body)
), usable AS (
    SELECT * FROM calls
    WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.status') = 'ok' AND json_type(j, '$.data') = 'OBJECT'
      AND json_type(j, '$.data.aqi') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      AND coalesce(length(json_extract_string(j, '$.data.time.s')), 0) > 0
), typed AS (
    SELECT call_id, execution_id, called_at,
           try_cast(json_extract_string(j, '$.data.time.s') AS TIMESTAMP) AS measured_at,
           try_cast(json_extract_string(j, '$.data.idx') AS INTEGER) AS station_id,
           json_extract_string(j, '$.data.city.name') AS city_name,
           req_country AS country_code,
           try_cast(round(try_cast(json_extract_string(j, '$.data.city.geo[0]') AS DECIMAL(38,17)), 6) AS DECIMAL(10,6)) AS latitude,
           try_cast(round(try_cast(json_extract_string(j, '$.data.city.geo[1]') AS DECIMAL(38,17)), 6) AS DECIMAL(10,6)) AS longitude,
           try_cast(round(try_cast(json_extract_string(j, '$.data.aqi') AS DECIMAL(38,17)), 0) AS INTEGER) AS aqi,
           json_extract_string(j, '$.data.dominentpol') AS dominant_pollutant,
           try_cast(round(try_cast(json_extract_string(j, '$.data.iaqi.pm25.v') AS DECIMAL(38,17)), 2) AS DECIMAL(10,2)) AS pm25,
           try_cast(round(try_cast(json_extract_string(j, '$.data.iaqi.pm10.v') AS DECIMAL(38,17)), 2) AS DECIMAL(10,2)) AS pm10,
           try_cast(round(try_cast(json_extract_string(j, '$.data.iaqi.o3.v') AS DECIMAL(38,17)), 2) AS DECIMAL(10,2)) AS o3,
           try_cast(round(try_cast(json_extract_string(j, '$.data.iaqi.no2.v') AS DECIMAL(38,17)), 2) AS DECIMAL(10,2)) AS no2,
           try_cast(round(try_cast(json_extract_string(j, '$.data.iaqi.so2.v') AS DECIMAL(38,17)), 2) AS DECIMAL(10,2)) AS so2,
           try_cast(round(try_cast(json_extract_string(j, '$.data.iaqi.co.v') AS DECIMAL(38,17)), 2) AS DECIMAL(10,2)) AS co,
           try_cast(round(try_cast(json_extract_string(j, '$.data.iaqi.t.v') AS DECIMAL(38,17)), 2) AS DECIMAL(5,2)) AS temperature,
           try_cast(round(try_cast(json_extract_string(j, '$.data.iaqi.h.v') AS DECIMAL(38,17)), 2) AS DECIMAL(5,2)) AS humidity,
           try_cast(round(try_cast(json_extract_string(j, '$.data.iaqi.p.v') AS DECIMAL(38,17)), 2) AS DECIMAL(7,2)) AS pressure,
           try_cast(round(try_cast(json_extract_string(j, '$.data.iaqi.w.v') AS DECIMAL(38,17)), 2) AS DECIMAL(6,2)) AS wind_speed,
           (json_extract_string(j, '$.data.city.geo[0]') IS NOT NULL) AS has_latitude,
           (json_extract_string(j, '$.data.city.geo[1]') IS NOT NULL) AS has_longitude,
           (json_extract_string(j, '$.data.iaqi.pm25.v') IS NOT NULL) AS has_pm25,
           (json_extract_string(j, '$.data.iaqi.pm10.v') IS NOT NULL) AS has_pm10,
           (json_extract_string(j, '$.data.iaqi.o3.v') IS NOT NULL) AS has_o3,
           (json_extract_string(j, '$.data.iaqi.no2.v') IS NOT NULL) AS has_no2,
           (json_extract_string(j, '$.data.iaqi.so2.v') IS NOT NULL) AS has_so2,
           (json_extract_string(j, '$.data.iaqi.co.v') IS NOT NULL) AS has_co,
           (json_extract_string(j, '$.data.iaqi.t.v') IS NOT NULL) AS has_temperature,
           (json_extract_string(j, '$.data.iaqi.h.v') IS NOT NULL) AS has_humidity,
           (json_extract_string(j, '$.data.iaqi.p.v') IS NOT NULL) AS has_pressure,
           (json_extract_string(j, '$.data.iaqi.w.v') IS NOT NULL) AS has_wind_speed
    FROM usable
)
SELECT *,
       station_id IS NULL OR measured_at IS NULL
       OR (has_latitude AND latitude IS NULL) OR (has_longitude AND longitude IS NULL)
       OR (has_pm25 AND pm25 IS NULL) OR (has_pm10 AND pm10 IS NULL) OR (has_o3 AND o3 IS NULL)
       OR (has_no2 AND no2 IS NULL) OR (has_so2 AND so2 IS NULL) OR (has_co AND co IS NULL)
       OR (has_temperature AND temperature IS NULL) OR (has_humidity AND humidity IS NULL)
       OR (has_pressure AND pressure IS NULL) OR (has_wind_speed AND wind_speed IS NULL)
       OR coalesce(length(dominant_pollutant), 0) > 10 OR coalesce(length(city_name), 0) > 100 AS violates
FROM typed
