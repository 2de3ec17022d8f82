-- Each air-quality row with the weather of its city closest in time, before or after it.
WITH rows AS (
    SELECT u.station_id, u.measured_at, u.aqi, lower(trim(c.req_city)) AS city,
           CASE WHEN json_type(CAST(c.body AS JSON), '$.data.time.v') IN ('UBIGINT', 'BIGINT')
                THEN epoch_ms(1000 * CAST(json_extract_string(CAST(c.body AS JSON), '$.data.time.v') AS BIGINT)) END AS measured_at_utc
    FROM (SELECT *, row_number() OVER (PARTITION BY station_id, measured_at ORDER BY called_at, call_id) AS rn
          FROM {usable_air_quality_rows} x WHERE NOT violates) u
    JOIN api_calls c USING (call_id) WHERE rn = 1
), nearest AS (
    SELECT r.station_id, r.measured_at,
           arg_min({'at': w.measured_at, 'temperature': w.temperature, 'precipitation': w.precipitation, 'wind_speed': w.wind_speed},
                   (abs(epoch(w.measured_at) - epoch(r.measured_at_utc)), w.measured_at, w.city)) AS w
    FROM rows r JOIN {weather_history} w ON lower(trim(w.city)) = r.city
    WHERE r.measured_at_utc IS NOT NULL GROUP BY 1, 2
)
SELECT r.station_id, r.measured_at, r.measured_at_utc, r.aqi, n.w.at AS weather_at,
       CAST(abs(epoch(n.w.at) - epoch(r.measured_at_utc)) AS BIGINT) AS gap_seconds, n.w.temperature, n.w.precipitation, n.w.wind_speed
FROM rows r LEFT JOIN nearest n USING (station_id, measured_at)
