"""Jobs that join histories over time: measurements with the nearest weather, readings with account periods, cities with stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.functions.text import trimmed
from layerline.operators import air_quality as AQ
from layerline.operators import meters as M
from layerline.operators.loads import keep_one
from layerline.operators.nearest import nearest_station
from layerline.operators.sequences import asof_latest, asof_nearest
from layerline.plans.meters import history
from layerline.plans.time_series import CALL_ORDER, air_quality_history, calls, weather_history
from layerline.session import stored
from layerline.sources import api_calls as A
from layerline.sources.tables import read_table


def _city(name: str) -> F.Column:
    return F.lower(trimmed(name))


def weather_beside(measurements: DataFrame, weather: DataFrame) -> DataFrame:
    """Each air-quality measurement with the weather of its city that was observed closest in time.

    ``measurements`` has ``measured_at_utc`` and ``city`` (as it was asked for),
    ``weather`` is the weather history. Cities match whatever their case and
    surrounding white space; of observations at one time, that with the smallest
    city text counts.
    """
    values = ["temperature", "precipitation", "wind_speed"]
    observed = keep_one(weather.select(_city("city").alias("_city"), F.col("measured_at").alias("weather_at"), F.col("city").alias("_text"), *values)
                        .where(F.col("_city").isNotNull() & F.col("weather_at").isNotNull()), ["_city", "weather_at"], ["_text"], last=False)
    asked = measurements.select("station_id", "measured_at", "measured_at_utc", "aqi", _city("city").alias("_city"))
    beside = asof_nearest(asked, observed, ["_city"], "measured_at_utc", "weather_at", values)
    gap = F.abs(F.timestamp_diff("SECOND", "weather_at", "measured_at_utc"))
    return beside.select("station_id", "measured_at", "measured_at_utc", "aqi", "weather_at", gap.alias("gap_seconds"), *values)


def account_periods(masters: DataFrame) -> DataFrame:
    """The periods in which each meter belonged to one account, also those without one.

    ``masters`` are the extracts of the meter master data with cleaned serials. One
    row counts for a meter and extract time: that with the greatest ``raw_data``,
    then ``account_ref``. A period starts at a meter's first extract and wherever
    the account changes. The windows hold one row per extract of a meter.
    """
    account = F.nullif(trimmed("account_ref"), F.lit(""))
    rows = masters.groupBy("meter_serial", "extracted_at").agg(F.max(F.struct("raw_data", account.alias("account_ref")))["account_ref"].alias("account_ref"))
    in_time = Window.partitionBy("meter_serial").orderBy("extracted_at")
    starts = rows.select("*", F.row_number().over(in_time).alias("_n"), F.lag("account_ref").over(in_time).alias("_last")) \
        .where((F.col("_n") == 1) | ~F.col("account_ref").eqNullSafe(F.col("_last")))
    return starts.select("meter_serial", "account_ref", F.col("extracted_at").alias("valid_from"),
                         F.lead("extracted_at").over(in_time).alias("valid_to"), (F.col("_n") == 1).alias("is_first"))


def consumption_per_period(periods: DataFrame, readings: DataFrame) -> DataFrame:
    """Opening and closing index of every period with an account, and the consumption between them.

    A period opens with the last reading at or before its start and closes with the
    last one at or before its end, so that use between two readings is billed once.
    A meter's first period opens with its first reading, as does one that starts before
    any. Readings meet the few times at which accounts change day by day, so a
    meter with very many readings is spread over tasks.
    """
    known = readings.where(F.col("index_value").isNotNull()).select("meter_serial", "timestamp_utc", "index_value")
    in_time = Window.partitionBy("meter_serial").orderBy("valid_from")
    started = asof_latest(periods, known, ["meter_serial"], "valid_from", "timestamp_utc", ["index_value"])
    read = F.struct("timestamp_utc", "index_value")
    at_start = F.when(F.col("timestamp_utc").isNotNull(), read)
    ends = known.groupBy("meter_serial").agg(F.min(read).alias("_first"), F.max(read).alias("_last"))
    bounds = (started.select(*periods.columns, at_start.alias("_open"), F.lead(at_start).over(in_time).alias("_next"))
              .join(ends, "meter_serial", "left").where(F.col("account_ref").isNotNull()))
    first = F.when(F.col("valid_to").isNull() | (F.col("_first.timestamp_utc") <= F.col("valid_to")), F.col("_first"))
    opening = F.coalesce(F.when(~F.col("is_first"), F.col("_open")), first)["index_value"]
    closing = F.when(F.col("valid_to").isNull(), F.col("_last")).otherwise(F.col("_next"))["index_value"]
    return bounds.select("meter_serial", "account_ref", "valid_from", "valid_to", opening.alias("opening_index"),
                         closing.alias("closing_index"), (closing - opening).alias("consumption"))


def stations_by_month(weather: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per weather city and month, the nearest station that reported in that month, and whether it changed.

    A city lies where its latest observation says, a station where its latest row of
    the month with both coordinates does.
    """
    located = measurements.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    stations = stored(keep_one(located.select("station_id", F.trunc("measured_at", "month").alias("month"), "measured_at", "latitude", "longitude"),
                               ["station_id", "month"], ["measured_at"]).drop("measured_at"), "stations-by-month")
    months = [r.month for r in stations.select("month").distinct().collect()]
    listed = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    cities = AQ.latest_per_city(weather).select("*", F.explode(listed).alias("month"))
    by_month = Window.partitionBy("city").orderBy("month")
    return (nearest_station(cities, stations, "city", ["month"])
            .withColumn("previous_station_id", F.lag("station_id").over(by_month))
            .select("city", "month", "station_id", "distance_km", "previous_station_id",
                    F.coalesce(F.col("previous_station_id") != F.col("station_id"), F.lit(False)).alias("changed")))


# Queries over a folder of landed tables ------------------------------------------------------------


def air_quality_with_weather(spark: SparkSession, base: str) -> DataFrame:
    """Every air-quality measurement with the weather observed closest in time in the same city."""
    landed = calls(spark, base)
    rows = A.loadable(A.air_quality_candidates(landed, A.measured_at_utc().alias("measured_at_utc"), F.col("req_city").alias("city")), A.AIR_QUALITY)
    first = keep_one(rows.select(*A.AIR_QUALITY_KEYS, "measured_at_utc", "aqi", "city", *CALL_ORDER), A.AIR_QUALITY_KEYS, CALL_ORDER, last=False)
    return weather_beside(stored(first, "measurements"), stored(weather_history(landed), "weather"))


def account_meter_periods(spark: SparkSession, base: str) -> DataFrame:
    """What each account used of a meter while it held it."""
    masters = M.valid_rows(read_table(spark, base, "meters"), M.METER_TABLES["meters"])
    return consumption_per_period(account_periods(masters), stored(history(spark, base, "meter_telemetry"), "readings"))


def weather_station_distance(spark: SparkSession, base: str) -> DataFrame:
    """Per weather city and month, the distance to its nearest reporting air-quality station."""
    landed = calls(spark, base)
    return stations_by_month(weather_history(landed), air_quality_history(landed))
