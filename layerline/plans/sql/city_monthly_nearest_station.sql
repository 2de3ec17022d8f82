-- Per weather city and month, the nearest air-quality station that reported, and whether it changed.
WITH cities AS (
    SELECT city, arg_max((latitude, longitude), measured_at) AS place FROM {weather_history} w GROUP BY 1
), stations AS (
    SELECT station_id, CAST(date_trunc('month', measured_at) AS DATE) AS month, arg_max((latitude, longitude), measured_at) AS place
    FROM {air_quality_history} a WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
), points AS (
    SELECT c.city, s.month, s.station_id, radians(CAST(c.place[1] AS DOUBLE)) AS lat1, radians(CAST(s.place[1] AS DOUBLE)) AS lat2,
           radians(CAST(s.place[2] AS DOUBLE)) - radians(CAST(c.place[2] AS DOUBLE)) AS dlon
    FROM cities c, stations s WHERE c.place[1] IS NOT NULL AND c.place[2] IS NOT NULL
), away AS (
    SELECT *, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((lat2 - lat1) / 2), 2) + cos(lat1) * cos(lat2) * pow(sin(dlon / 2), 2)))) AS distance_km FROM points
), nearest AS (
    SELECT city, month, station_id, distance_km FROM away
    QUALIFY row_number() OVER (PARTITION BY city, month ORDER BY round(distance_km, 9), station_id) = 1
)
SELECT *, lag(station_id) OVER w AS previous_station_id, coalesce(lag(station_id) OVER w <> station_id, false) AS changed
FROM nearest WINDOW w AS (PARTITION BY city ORDER BY month)
