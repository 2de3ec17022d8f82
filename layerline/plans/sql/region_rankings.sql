-- Listed regions ranked by total population and by country count, ties by region.
SELECT region,
       CAST(row_number() OVER (ORDER BY total_population DESC NULLS FIRST, region) AS INTEGER) AS rank_by_population,
       CAST(row_number() OVER (ORDER BY total_countries DESC NULLS FIRST, region) AS INTEGER) AS rank_by_countries
FROM {country_region_statistics} s
