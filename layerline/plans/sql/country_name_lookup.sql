-- Countries of the history whose common name contains 'la', ignoring case.
SELECT code_iso3, name_common, region FROM {country_history_scalars} h WHERE lower(name_common) LIKE '%la%'
