"""Reports spanning several loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.plans.countries import load_countries
from layerline.plans.meters import consolidate_meter_telemetry
from layerline.plans.time_series import air_quality_history, calls, weather_history


def freshness(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per label: row count and latest value of its time column, combined with ``UNION ALL``."""
    out = None
    for label, (df, time_col) in tables.items():
        part = df.agg(F.lit(label).alias("label"), F.count(F.lit(1)).alias("rows"),
                      F.max(F.col(time_col).cast("timestamp_ntz")).alias("latest"))
        out = part if out is None else out.unionByName(part)
    return out


def table_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Row counts and latest load time of the country, air-quality, weather and telemetry histories."""
    c = calls(spark, base)
    return freshness({
        "countries": (load_countries(spark, base), "last_updated_at"),
        "air_quality": (air_quality_history(c), "measured_at"),
        "weather": (weather_history(c), "measured_at"),
        "telemetry": (consolidate_meter_telemetry(spark, base), "updated_at"),
    })
