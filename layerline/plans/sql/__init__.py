"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``.sql`` file here computes one result over views named after the
landed tables. A file may use another file's result as ``{file_name}``;
``reference_sql`` expands those references into subqueries. The tests
compare the Spark queries with these statements.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent

# Query name -> the reference SQL file that states its result.
QUERY_SQL = {
    "consolidate_meter_telemetry": "consolidated_meter_telemetry",
    "consolidate_periodic_indices": "consolidated_periodic_indices",
    "consolidate_manual_reads": "consolidated_manual_reads",
    "consolidate_daily_backflow": "consolidated_daily_backflow",
    "consolidate_alarm_days": "consolidated_alarm_days",
    "consolidate_radio_alarms": "consolidated_radio_alarms",
    "consolidate_meters": "consolidated_meters",
    "consolidate_accounts": "consolidated_accounts",
    "consolidate_routes": "consolidated_routes",
    "daily_consumption": "daily_meter_consumption",
    "latest_reading": "latest_meter_reading",
    "backflow_severity": "backflow_days_by_severity",
    "recent_backflow": "recent_meter_backflow",
    "meter_resets": "meter_index_drops",
    "reading_gaps": "meter_reading_gaps",
    "manual_vs_telemetry": "manual_reads_against_telemetry",
    "route_daily_consumption": "route_daily_meter_consumption",
    "account_monthly_consumption": "account_monthly_meter_consumption",
    "unknown_meter_references": "unknown_meter_serials",
    "route_membership_mismatch": "route_membership_disagreements",
    "approx_top_alarm_meters": "radio_alarm_top_meters",
    "alarm_type_daily_counts": "alarm_type_daily_meter_counts",
    "meter_merge_counts": "telemetry_run_merge_counts",
    "late_arrivals": "staging_late_arrivals",
    "api_call_health": "api_call_daily_health",
    "load_air_quality": "air_quality_history",
    "load_weather": "weather_history",
    "hourly_aqi": "hourly_city_aqi",
    "recent_aqi_by_country": "recent_country_aqi",
    "avg_temperature": "country_mean_temperature",
    "aqi_category": "air_quality_categories",
    "station_catalog": "air_quality_stations",
    "weather_daily_summary": "city_daily_weather",
    "partition_stats": "air_quality_month_ranges",
    "latest_weather": "newest_weather_rows",
    "upsert_overwrite_air_quality": "air_quality_corrections",
    "air_quality_append_counts": "air_quality_run_append_counts",
    "changed_rows": "countries_updated_after_first_load",
    "region_stats": "country_region_statistics",
    "region_summary": "country_region_summary",
    "country_merge_counts": "country_run_merge_counts",
    "population_change_alerts": "country_population_moves",
    "capital_lookup_keys": "country_capital_keys",
    "language_country_counts": "country_language_counts",
    "lookup_countries": "country_name_lookup",
    "quarantine_country_records": "rejected_country_records",
    "quality_report": "staging_quality",
    "extraction_counts": "run_feed_extraction_counts",
    "completeness_probe": "country_completeness",
    "top_regions": "region_rankings",
    "staging_drift": "last_run_population_drift",
    "recent_for_station": "busiest_station_recent_rows",
    "search_stations": "stations_named_centro",
    "stations_in_bounds": "stations_in_box",
    "enrich_with_country": "air_quality_with_country",
    "read_country_payloads": "parsed_country_payloads",
    "flatten_weather": "flattened_weather_calls",
    "filter_valid_measurements": "valid_air_quality_measurements",
    "conform_to_schema": "air_quality_schema_violations",
    "flatten_air_quality": "flattened_air_quality_calls",
    "table_freshness": "loaded_table_freshness",
    "backflow_alerts": "heavy_backflow_days",
    "weather_append_counts": "weather_run_append_counts",
    "latest_for_run": "last_run_inserted_rows",
    "station_lookup": "current_station_and_city_readings",
    "meter_overview": "meter_current_overview",
    "air_quality_with_weather": "air_quality_with_nearest_weather",
    "account_meter_periods": "account_period_consumption",
    "weather_station_distance": "city_monthly_nearest_station",
}

_REF = re.compile(r"\{([a-z0-9_]+)\}")


def reference_sql(name: str) -> str:
    """The SQL of file ``name`` with every ``{other}`` replaced by ``(<other's SQL>)``."""
    text = (HERE / f"{name}.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _REF.sub(lambda m: f"({reference_sql(m.group(1))})", text)


def oracle_queries() -> dict[str, str]:
    """Query name -> expanded reference SQL."""
    return {query: reference_sql(file) for query, file in QUERY_SQL.items()}
