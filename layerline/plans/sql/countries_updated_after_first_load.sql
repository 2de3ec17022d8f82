-- Countries of the history updated after their first load.
SELECT code_iso3, name_common, version, first_loaded_at, last_updated_at FROM {country_history_scalars} h WHERE version > 1
