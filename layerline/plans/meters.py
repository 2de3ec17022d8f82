"""Water-meter jobs over the staging extracts.

Each consolidation reads every extract of a table and returns its audited
history; the analytics read those histories. ``layerline.streaming`` keeps
the same histories up to date as extracts land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.functions.labels import backflow_severity
from layerline.operators import meters as M
from layerline.sources.tables import read_table

AS_OF = "2025-12-01"


def history(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The consolidated history of one meter extract table."""
    return M.consolidate(read_table(spark, base, table), M.METER_TABLES[table])


def consolidate_meter_telemetry(spark: SparkSession, base: str) -> DataFrame:
    return history(spark, base, "meter_telemetry")


def consolidate_periodic_indices(spark: SparkSession, base: str) -> DataFrame:
    return history(spark, base, "periodic_indices")


def consolidate_manual_reads(spark: SparkSession, base: str) -> DataFrame:
    return history(spark, base, "manual_reads")


def consolidate_daily_backflow(spark: SparkSession, base: str) -> DataFrame:
    return history(spark, base, "daily_backflow")


def consolidate_alarm_days(spark: SparkSession, base: str) -> DataFrame:
    return history(spark, base, "alarm_days")


def consolidate_radio_alarms(spark: SparkSession, base: str) -> DataFrame:
    return history(spark, base, "radio_alarms")


def consolidate_meters(spark: SparkSession, base: str) -> DataFrame:
    return history(spark, base, "meters")


def consolidate_accounts(spark: SparkSession, base: str) -> DataFrame:
    return history(spark, base, "accounts")


def consolidate_routes(spark: SparkSession, base: str) -> DataFrame:
    return history(spark, base, "routes")


def meter_merge_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per telemetry extract run loaded in order: reading keys staged, inserted, updated, total."""
    return M.merge_counts_by_run(read_table(spark, base, "meter_telemetry"), M.METER_TABLES["meter_telemetry"])


def daily_consumption(spark: SparkSession, base: str) -> DataFrame:
    return M.daily_consumption(consolidate_meter_telemetry(spark, base))


def latest_reading(spark: SparkSession, base: str) -> DataFrame:
    return M.latest_reading(consolidate_meter_telemetry(spark, base))


def backflow_severity_report(spark: SparkSession, base: str) -> DataFrame:
    """Every consolidated meter-day with reverse flow, labelled by severity."""
    return M.with_severity(consolidate_daily_backflow(spark, base))


def recent_backflow(spark: SparkSession, base: str) -> DataFrame:
    return M.recent_backflow(consolidate_daily_backflow(spark, base), AS_OF, 7)


def meter_resets(spark: SparkSession, base: str) -> DataFrame:
    return M.meter_resets(consolidate_meter_telemetry(spark, base))


def reading_gaps(spark: SparkSession, base: str) -> DataFrame:
    return M.reading_gaps(consolidate_meter_telemetry(spark, base), 24)


def manual_vs_telemetry(spark: SparkSession, base: str) -> DataFrame:
    return M.manual_vs_telemetry(consolidate_manual_reads(spark, base), consolidate_meter_telemetry(spark, base))


def route_daily_consumption(spark: SparkSession, base: str) -> DataFrame:
    return M.route_daily_consumption(daily_consumption(spark, base), consolidate_meters(spark, base))


def account_monthly_consumption(spark: SparkSession, base: str) -> DataFrame:
    return M.account_monthly_consumption(daily_consumption(spark, base), consolidate_meters(spark, base),
                                         consolidate_accounts(spark, base))


def alarm_type_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    return M.alarm_type_daily_counts(consolidate_alarm_days(spark, base), consolidate_radio_alarms(spark, base))


def unknown_meter_references(spark: SparkSession, base: str) -> DataFrame:
    """Readings, alarms and routes naming meters absent from the meter master data."""
    sources = {
        "telemetry": consolidate_meter_telemetry(spark, base),
        "periodic": consolidate_periodic_indices(spark, base),
        "backflow": consolidate_daily_backflow(spark, base),
        "route": M.route_members(consolidate_routes(spark, base)),
    }
    return M.unknown_meter_references(sources, consolidate_meters(spark, base))


def route_membership_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return M.route_membership_mismatch(consolidate_routes(spark, base), consolidate_meters(spark, base))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per meter staging table: rows, NULL keys, repeated keys and history rows."""
    out = None
    for name, spec in M.METER_TABLES.items():
        part = M.quality_report(read_table(spark, base, name), spec)
        out = part if out is None else out.unionByName(part)
    return out


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per table and delay in whole days: staged rows extracted that long after their own time."""
    parts = [M.late_arrivals(read_table(spark, base, t), t, c)
             for t, c in [("meter_telemetry", "timestamp_utc"), ("periodic_indices", "timestamp_utc"),
                          ("daily_backflow", "date")]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_meters_reporting_daily(spark: SparkSession, base: str) -> DataFrame:
    return M.reporting_meters_daily([read_table(spark, base, "meter_telemetry"),
                                     read_table(spark, base, "periodic_indices")])


def approx_top_alarm_meters(spark: SparkSession, base: str) -> DataFrame:
    return M.top_alarm_meters(consolidate_radio_alarms(spark, base), 20)


def consumption_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return M.consumption_anomalies(daily_consumption(spark, base), consolidate_daily_backflow(spark, base))


def backflow_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Consolidated meter-days whose reverse-flow volume exceeds 10, with their severity."""
    bf = consolidate_daily_backflow(spark, base)
    return (bf.where(F.col("backflow_volume") > 10)
            .select("meter_serial", "date", "backflow_volume", backflow_severity(F.col("backflow_volume"))
                    .alias("severidad")))
