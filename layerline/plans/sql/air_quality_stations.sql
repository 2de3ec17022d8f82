-- One row per station: attributes of its latest row (ties: greater name) and its row count.
SELECT station_id, city_name, country_code, latitude, longitude, measurements
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY measured_at DESC, city_name DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY station_id) AS measurements
      FROM {air_quality_history} h)
WHERE rn = 1
