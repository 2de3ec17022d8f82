-- Per language code and region as stored: countries of the history listing the language.
SELECT language, region, count(*) AS countries
FROM {country_history_scalars} h, unnest(h.language_codes) AS u(language)
GROUP BY 1, 2
