-- Key attributes of every history code; languages and currencies default to empty maps, so are present.
SELECT code_iso3, name_common, population, landlocked, true AS has_languages, true AS has_currencies
FROM {country_history_scalars} h
