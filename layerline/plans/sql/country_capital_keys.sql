-- Distinct (lower-cased, trimmed first capital, ISO2) request keys of the country history.
SELECT DISTINCT lower(trim(first_capital)) AS capital, code_iso2
FROM {country_history_scalars} h
WHERE first_capital IS NOT NULL AND lower(trim(first_capital)) <> '' AND code_iso2 IS NOT NULL
