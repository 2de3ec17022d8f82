"""Jobs that tie air-quality measurements to the city that was asked for.

A measurement names its station, not the city whose name was sent to the
service. That city is in the call the measurement was taken from, so each
history row keeps it from there. City names match whatever their case and
surrounding white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.functions.text import trimmed
from layerline.operators.loads import keep_one
from layerline.plans.time_series import CALL_ORDER, calls
from layerline.sources import api_calls as A


def city_key(city: str) -> Column:
    """A city name by which calls match: trimmed, in lower case, null when nothing is left."""
    name = F.lower(trimmed(city))
    return F.when(name != "", name)


def measured_for_city(api_calls: DataFrame, columns: list[str]) -> DataFrame:
    """The air-quality history's keys and ``columns``, with ``call_id`` and the ``place`` that the call asked for."""
    rows = A.loadable(A.air_quality_candidates(api_calls, city_key("req_city").alias("place")), A.AIR_QUALITY)
    return keep_one(rows.select(*A.AIR_QUALITY_KEYS, *columns, "place", *CALL_ORDER), A.AIR_QUALITY_KEYS, CALL_ORDER, last=False)


def current_readings(measured: DataFrame) -> DataFrame:
    """The newest reading of each station id and of each city (ties: the smaller ``station_id``)."""
    lookups = F.array(F.struct(F.lit("station").alias("lookup"), F.col("station_id").cast("string").alias("value")),
                      F.struct(F.lit("city").alias("lookup"), F.col("place").alias("value")))
    rows = measured.select(F.inline(lookups), "station_id", "city_name", "measured_at", "aqi", "dominant_pollutant")
    newest = keep_one(rows.where(F.col("value").isNotNull()), ["lookup", "value"],
                      [F.col("measured_at"), (-F.col("station_id").cast("long")).alias("smaller")])
    return newest.select("lookup", "value", "station_id", "city_name", "measured_at", "aqi", "dominant_pollutant")


# Queries over a folder of landed tables ------------------------------------------------------------


def station_lookup(spark: SparkSession, base: str) -> DataFrame:
    """The current reading by station id and by city, as the air-quality service answers them."""
    return current_readings(measured_for_city(calls(spark, base), ["city_name", "aqi", "dominant_pollutant"]))
