-- The newest air-quality row of each station id and of each city that was asked for.
WITH history AS (
    SELECT u.station_id, u.city_name, u.measured_at, u.aqi, u.dominant_pollutant,
           lower(trim(c.req_city, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160))) AS place
    FROM {usable_air_quality_rows} u JOIN api_calls c ON c.call_id = u.call_id
    WHERE NOT u.violates
    QUALIFY row_number() OVER (PARTITION BY u.station_id, u.measured_at ORDER BY u.called_at, u.call_id) = 1
), lookups AS (
    SELECT 'station' AS lookup, CAST(station_id AS VARCHAR) AS value, * EXCLUDE (place) FROM history
    UNION ALL
    SELECT 'city', place, * EXCLUDE (place) FROM history WHERE place <> ''
)
SELECT lookup, value, station_id, city_name, measured_at, aqi, dominant_pollutant
FROM lookups
QUALIFY row_number() OVER (PARTITION BY lookup, value ORDER BY measured_at DESC, station_id) = 1
