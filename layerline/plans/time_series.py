"""Air-quality and weather jobs over the landed ``api_calls`` table.

Both histories are append-only with first-wins keys: per (station,
measured_at) or (measured_at, city) the row of the earliest
(``called_at``, ``call_id``) is kept, and later polls of the same key are
duplicates. Rows that break the history schema are quarantined instead of
loaded. Runs are taken in order of their earliest ``called_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.operators import air_quality as AQ
from layerline.operators.loads import first_run_counts, keep_one
from layerline.operators.nearest import nearest_station as nearest_in_cells
from layerline.plans.countries import load_countries
from layerline.session import stored
from layerline.sources import api_calls as A
from layerline.sources.tables import read_table

AS_OF = "2025-12-01 00:00:00"
CALL_ORDER = ["called_at", "call_id"]
RUN_ORDER = ["run_ts", "execution_id"]


def calls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_calls")


def feed_run_times(api_calls: DataFrame, feed: str) -> DataFrame:
    """Each run of a feed with ``run_ts``, its earliest ``called_at``.

    A join sends this side, one short row per run, to every task. By the size of the
    compressed files alone, Spark may send the calls' rows instead.
    """
    return F.broadcast(api_calls.where(F.col("feed") == feed).groupBy("execution_id")
                       .agg(F.min("called_at").alias("run_ts")))


def air_quality_loadable(api_calls: DataFrame) -> DataFrame:
    """Usable air-quality rows without schema violations, with run and call order columns."""
    return A.loadable(A.air_quality_candidates(api_calls), A.AIR_QUALITY) \
        .select("call_id", "execution_id", "called_at", *A.AIR_QUALITY_COLUMNS)


def weather_loadable(api_calls: DataFrame) -> DataFrame:
    """Usable weather rows without schema violations, with run and call order columns."""
    return A.loadable(A.weather_candidates(api_calls), A.WEATHER) \
        .select("call_id", "execution_id", "called_at", *A.WEATHER_COLUMNS)


def first_wins(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the earliest (``called_at``, ``call_id``)."""
    return keep_one(rows.select(*keys, *[c for c in columns if c not in keys], *CALL_ORDER), keys, CALL_ORDER,
                    last=False).select(*columns)


def air_quality_history(api_calls: DataFrame) -> DataFrame:
    return first_wins(air_quality_loadable(api_calls), A.AIR_QUALITY_KEYS, A.AIR_QUALITY_COLUMNS)


def weather_history(api_calls: DataFrame) -> DataFrame:
    return first_wins(weather_loadable(api_calls), A.WEATHER_KEYS, A.WEATHER_COLUMNS)


def append_counts_per_run(rows: DataFrame, run_times: DataFrame, keys: list[str]) -> DataFrame:
    """Per run with loadable rows, runs applied in order: staged, inserted, duplicates, history total.

    Inserted counts keys first seen in the run (once each, the run's first
    row being the one stored); the running total is a window over the run
    summaries only.
    """
    with_run = rows.join(run_times, "execution_id")
    firsts = first_run_counts(with_run, keys, RUN_ORDER)
    staged = with_run.groupBy("execution_id").agg(F.count(F.lit(1)).alias("staged"))
    w = Window.orderBy(*RUN_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (firsts.join(staged, "execution_id")
            .withColumn("duplicates", F.col("staged") - F.col("inserted"))
            .withColumn("total", F.sum("inserted").over(w).cast("bigint"))
            .select("execution_id", "staged", "inserted", "duplicates", "total"))


# Queries over a folder of landed tables ------------------------------------------------------------


def load_air_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every landed air-quality measurement appended once, keyed by station and time."""
    return air_quality_history(calls(spark, base))


def load_weather(spark: SparkSession, base: str) -> DataFrame:
    """Every landed weather observation appended once, keyed by time and city."""
    return weather_history(calls(spark, base))


def flatten_air_quality(spark: SparkSession, base: str) -> DataFrame:
    return A.flatten_air_quality(calls(spark, base))


def flatten_weather(spark: SparkSession, base: str) -> DataFrame:
    return A.flatten_weather(calls(spark, base))


def filter_valid_measurements(spark: SparkSession, base: str) -> DataFrame:
    return A.filter_valid_measurements(calls(spark, base))


def conform_to_schema(spark: SparkSession, base: str) -> DataFrame:
    return A.conform_to_schema(calls(spark, base))


def air_quality_append_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per air-quality run loaded in order: staged, inserted, duplicate and total rows."""
    c = calls(spark, base)
    return append_counts_per_run(air_quality_loadable(c), feed_run_times(c, A.AIR_QUALITY), A.AIR_QUALITY_KEYS)


def weather_append_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per weather run loaded in order: staged, inserted, duplicate and total rows."""
    c = calls(spark, base)
    return append_counts_per_run(weather_loadable(c), feed_run_times(c, A.WEATHER), A.WEATHER_KEYS)


def extraction_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.extraction_counts(calls(spark, base))


def api_call_health(spark: SparkSession, base: str) -> DataFrame:
    return A.api_call_health(calls(spark, base))


def hourly_aqi(spark: SparkSession, base: str) -> DataFrame:
    return AQ.hourly_aqi(load_air_quality(spark, base))


def recent_aqi_by_country(spark: SparkSession, base: str) -> DataFrame:
    return AQ.recent_aqi_by_country(load_air_quality(spark, base), AS_OF, 30)


def avg_temperature(spark: SparkSession, base: str) -> DataFrame:
    return AQ.avg_temperature(load_weather(spark, base))


def latest_for_run(spark: SparkSession, base: str) -> DataFrame:
    """The five newest air-quality rows inserted by the last run that inserted any."""
    c = calls(spark, base)
    rows = air_quality_loadable(c).join(feed_run_times(c, A.AIR_QUALITY), "execution_id")
    inserted = stored(keep_one(rows.select(*A.AIR_QUALITY_KEYS, "city_name", "aqi", *RUN_ORDER, *CALL_ORDER),
                               A.AIR_QUALITY_KEYS, [*RUN_ORDER, *CALL_ORDER], last=False), "inserted-rows")
    last_run = inserted.groupBy().agg(F.max(F.struct(*RUN_ORDER)).alias("_last"))
    mine = inserted.join(last_run, F.struct(*RUN_ORDER) == F.col("_last"))
    return (mine.orderBy(F.desc("measured_at"), F.asc("station_id")).limit(5)
            .select("station_id", "measured_at", "city_name", "aqi"))


def recent_for_station(spark: SparkSession, base: str) -> DataFrame:
    """The ten newest rows of the busiest station from the 7 days before 2025-12-01 on."""
    history = stored(load_air_quality(spark, base).select("station_id", "measured_at", "aqi", "pm25"), "station-rows")
    since = F.lit(AS_OF).cast("timestamp_ntz") - F.expr("INTERVAL 7 DAYS")
    rows = history.join(AQ.busiest_station(history), "station_id").where(F.col("measured_at") >= since)
    return rows.orderBy(F.desc("measured_at")).limit(10).select("station_id", "measured_at", "aqi", "pm25")


def latest_weather(spark: SparkSession, base: str) -> DataFrame:
    """The ten newest weather rows, ties by city."""
    return (load_weather(spark, base).orderBy(F.desc("measured_at"), F.asc("city")).limit(10)
            .select("city", "measured_at", "temperature", "humidity"))


def aqi_category(spark: SparkSession, base: str) -> DataFrame:
    return AQ.with_aqi_category(load_air_quality(spark, base))


def station_catalog(spark: SparkSession, base: str) -> DataFrame:
    return AQ.station_catalog(load_air_quality(spark, base))


def search_stations(spark: SparkSession, base: str) -> DataFrame:
    """Stations whose name contains 'centro'."""
    return AQ.search_stations(station_catalog(spark, base), "centro")


def stations_in_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Stations inside latitude 30..60 and longitude -20..40."""
    return AQ.stations_in_bounds(station_catalog(spark, base), 30, -20, 60, 40)


def nearest_station(spark: SparkSession, base: str) -> DataFrame:
    """For every weather city (its latest coordinates), the closest air-quality station."""
    c = calls(spark, base)
    catalog = stored(AQ.station_catalog(air_quality_history(c)), "station-catalog")
    return nearest_in_cells(AQ.latest_per_city(weather_history(c)), catalog)


def enrich_with_country(spark: SparkSession, base: str) -> DataFrame:
    return AQ.enrich_with_country(load_air_quality(spark, base), load_countries(spark, base))


def weather_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return AQ.weather_daily_summary(load_weather(spark, base))


def upsert_overwrite_air_quality(spark: SparkSession, base: str) -> DataFrame:
    """Later station reports applied as corrections: per key the latest (called_at, call_id) row."""
    rows = air_quality_loadable(calls(spark, base))
    return keep_one(rows.select(*A.AIR_QUALITY_COLUMNS, *CALL_ORDER), A.AIR_QUALITY_KEYS, CALL_ORDER,
                    last=True).select(*A.AIR_QUALITY_COLUMNS)


def partition_stats(spark: SparkSession, base: str) -> DataFrame:
    return AQ.partition_stats(load_air_quality(spark, base))


def approx_aqi_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return AQ.aqi_quantiles(load_air_quality(spark, base))
