-- Per listed region of the country history: counts, totals (NULL as 0), twice-rounded mean, flag counts.
WITH regions(region) AS (VALUES ('africa'), ('americas'), ('asia'), ('europe'), ('oceania')),
stats AS (
    SELECT lower(region) AS region, count(*) AS n, coalesce(sum(population), 0) AS total_population,
           coalesce(sum(area), 0) AS total_area, count(*) FILTER (WHERE landlocked) AS landlocked_count,
           count(*) FILTER (WHERE independent) AS independent_count, count(*) FILTER (WHERE un_member) AS un_member_count
    FROM {country_history_scalars} h GROUP BY 1
)
SELECT r.region, CAST(coalesce(n, 0) AS INTEGER) AS total_countries, CAST(coalesce(total_population, 0) AS BIGINT) AS total_population,
       CAST(coalesce(round(round(CAST(total_population AS DECIMAL(20,0)) / CAST(n AS DECIMAL(10,0)), 2), 0), 0) AS BIGINT) AS avg_population,
       CAST(coalesce(total_area, 0) AS DECIMAL(15,2)) AS total_area, CAST(coalesce(landlocked_count, 0) AS INTEGER) AS landlocked_count,
       CAST(coalesce(independent_count, 0) AS INTEGER) AS independent_count, CAST(coalesce(un_member_count, 0) AS INTEGER) AS un_member_count
FROM regions r LEFT JOIN stats s USING (region)
