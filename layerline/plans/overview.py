"""One current row per water meter, from all histories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.functions.text import trimmed
from layerline.operators import meters as M
from layerline.plans.meters import history

#: Where readings come from; at equal times the first source counts.
READING_SOURCES = {"telemetry": "meter_telemetry", "periodic": "periodic_indices", "manual": "manual_reads"}


def newest_readings(readings: dict[str, DataFrame]) -> DataFrame:
    """Per meter, the newest reading with an index over all sources, named in order of preference."""
    rows = [df.where(F.col("index_value").isNotNull()).select(
        "meter_serial", F.struct(F.col("timestamp_utc").alias("last_read_at"), F.lit(-place).alias("_preference"),
                                 F.col("index_value").alias("last_index"), F.lit(source).alias("last_source")).alias("_last"))
            for place, (source, df) in enumerate(readings.items())]
    newest = reduce(DataFrame.unionByName, rows).groupBy("meter_serial").agg(F.max("_last").alias("_last"))
    return newest.select("meter_serial", "_last.last_read_at", "_last.last_index", "_last.last_source")


def alarm_summary(alarm_days: DataFrame, radio_alarms: DataFrame) -> DataFrame:
    """Per meter, distinct alarms (a code on a day) over both sources and their latest date."""
    columns = ["meter_serial", "alarm_date", "alarm_type"]
    raised = M.alarm_codes(alarm_days).select(*columns).unionByName(radio_alarms.select(*columns)).distinct()
    return raised.groupBy("meter_serial").agg(F.count(F.lit(1)).alias("alarms"), F.max("alarm_date").alias("last_alarm_date"))


def backflow_summary(backflow: DataFrame) -> DataFrame:
    """Per meter, days with reverse flow and their volume."""
    return backflow.where(F.col("backflow_volume") > 0).groupBy("meter_serial").agg(
        F.count(F.lit(1)).alias("backflow_days"), F.sum("backflow_volume").cast("decimal(25,3)").alias("backflow_total"))


def meter_overview(spark: SparkSession, base: str) -> DataFrame:
    """Each meter of the master data with its customer, route, newest reading, alarms and reverse flow.

    Every history is reduced to one row per meter before it is joined.
    """
    def own(name: str) -> F.Column:
        return F.nullif(trimmed(name), F.lit("")).alias(name)

    masters = history(spark, base, "meters").select("meter_serial", own("account_ref"), own("route_code"))
    accounts = history(spark, base, "accounts").select("account_ref", "account_name")
    routes = history(spark, base, "routes").select("route_code", "route_name")
    readings = newest_readings({source: history(spark, base, table) for source, table in READING_SOURCES.items()})
    alarms = alarm_summary(history(spark, base, "alarm_days"), history(spark, base, "radio_alarms"))
    backflow = backflow_summary(history(spark, base, "daily_backflow"))
    joined = (masters.join(accounts, "account_ref", "left").join(routes, "route_code", "left")
              .join(readings, "meter_serial", "left").join(alarms, "meter_serial", "left").join(backflow, "meter_serial", "left"))
    return joined.select(
        "meter_serial", "account_ref", "account_name", "route_code", "route_name", "last_read_at", "last_index", "last_source",
        F.coalesce("alarms", F.lit(0)).cast("bigint").alias("alarms"), "last_alarm_date",
        F.coalesce("backflow_days", F.lit(0)).cast("bigint").alias("backflow_days"),
        F.coalesce("backflow_total", F.lit(0)).cast("decimal(25,3)").alias("backflow_total"))
