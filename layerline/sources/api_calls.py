"""Landed HTTP calls: flattening weather and air-quality bodies into typed rows.

``api_calls`` holds one landed call per row (``call_id`` unique) with the
request's own columns and the raw ``body``. A body is parsed once into a
variant. Measures are rounded half away from zero into the history table's
decimal types; a value that does not fit becomes NULL in the typed column
and is reported by ``with_violations``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.functions import built_once
from layerline.functions import json as J
from layerline.functions.numeric import round_to_decimal, round_to_int

WEATHER = "weather"
AIR_QUALITY = "air_quality"

# Air-quality pollutant and weather keys of ``iaqi`` and their history columns.
IAQI_COLUMNS = [("pm25", "pm25"), ("pm10", "pm10"), ("o3", "o3"), ("no2", "no2"), ("so2", "so2"), ("co", "co"),
                ("t", "temperature"), ("h", "humidity"), ("p", "pressure"), ("w", "wind_speed")]

# Decimal types of the air-quality history's measures: column -> (precision, scale).
AIR_QUALITY_DECIMALS = {
    "latitude": (10, 6), "longitude": (10, 6),
    "pm25": (10, 2), "pm10": (10, 2), "o3": (10, 2), "no2": (10, 2), "so2": (10, 2), "co": (10, 2),
    "temperature": (5, 2), "humidity": (5, 2), "pressure": (7, 2), "wind_speed": (6, 2),
}
# Text length limits of the air-quality history.
AIR_QUALITY_LENGTHS = {"dominant_pollutant": 10, "city_name": 100}
AIR_QUALITY_COLUMNS = ["measured_at", "station_id", "city_name", "country_code", "latitude", "longitude", "aqi",
                       "dominant_pollutant", "pm25", "pm10", "o3", "no2", "so2", "co", "temperature", "humidity",
                       "pressure", "wind_speed"]
AIR_QUALITY_KEYS = ["station_id", "measured_at"]

# Weather measures: body field under ``current`` -> (history column, precision, scale).
WEATHER_MEASURES = [("temperature_2m", "temperature", 5, 2), ("relative_humidity_2m", "humidity", 5, 2),
                    ("precipitation", "precipitation", 7, 2), ("wind_speed_10m", "wind_speed", 6, 2)]
WEATHER_DECIMALS = {"latitude": (10, 6), "longitude": (10, 6),
                    **{col: (p, s) for _, col, p, s in WEATHER_MEASURES}}
WEATHER_COLUMNS = ["measured_at", "country", "city", "latitude", "longitude", "temperature", "humidity",
                   "precipitation", "wind_speed", "weather_code"]
WEATHER_KEYS = ["measured_at", "city"]

# NOT NULL, precision and length rule names of a schema violation.
NOT_NULL = "NOT_NULL"
PRECISION = "PRECISION"
LENGTH = "LENGTH"


def _parsed(calls: DataFrame, feed: str) -> DataFrame:
    rows = calls.where((F.col("feed") == feed) & F.col("ok"))
    return J.with_parsed(rows, "body").where(J.is_object(F.col("v")))


def _aq_paths() -> list[tuple[str, str]]:
    return ([("latitude", "$.data.city.geo[0]"), ("longitude", "$.data.city.geo[1]")]
            + [(col, f"$.data.iaqi.{key}.v") for key, col in IAQI_COLUMNS])


def flatten_air_quality(calls: DataFrame) -> DataFrame:
    """One row per successful air-quality call whose body is an object with object ``data``.

    Values are untyped doubles and text, before any validity rule.
    """
    rows = _parsed(calls, AIR_QUALITY).where(J.is_object(J.field(F.col("v"), "$.data")))
    return rows.select(*_aq_flat_columns())


@built_once
def _aq_flat_columns() -> list[Column]:
    v = F.col("v")
    return [
        F.col("call_id"),
        J.get(v, "$.data.idx", "int").alias("station_id"),
        J.get(v, "$.data.aqi", "string").alias("aqi_text"),
        J.get(v, "$.data.dominentpol", "string").alias("dominant_pollutant"),
        J.get(v, "$.data.city.name", "string").alias("city_name"),
        J.get(v, "$.data.city.url", "string").alias("station_url"),
        *[J.get(v, path, "double").alias(col) for col, path in _aq_paths()],
        J.get(v, "$.data.time.s", "string").alias("time_s"),
        J.get(v, "$.data.time.tz", "string").alias("time_tz"),
        J.get(v, "$.data.time.v", "bigint").alias("time_v"),
        F.col("req_country").alias("country_code"),
    ]


def air_quality_candidates(calls: DataFrame, *more: Column) -> DataFrame:
    """Usable air-quality measurements, typed, with presence flags for the schema checks.

    Kept: ``ok`` calls with status 200 whose body is an object with status
    ``ok``, object ``data``, a numeric ``aqi`` and a non-empty ``time.s``.
    Columns: ``call_id``, ``execution_id``, ``called_at``, the 18 history
    columns, and ``_has_<col>`` for each decimal column (the raw value was
    present, so a NULL typed value means it did not fit). ``more`` adds columns
    made from the call and its parsed body ``v``.
    """
    rows = _parsed(calls, AIR_QUALITY).where(F.col("status") == 200).where(_aq_usable_v())
    return rows.select(*_aq_candidate_columns(), *more)


def measured_at_utc() -> Column:
    """The UTC time of an air-quality body ``v`` from its seconds since 1970; NULL when absent or not a whole number."""
    v = F.col("v")
    seconds = J.get(v, "$.data.time.v", "decimal(38,17)")
    whole = J.is_number(v, "$.data.time.v") & (seconds == F.floor(seconds)) & (F.abs(seconds) < 100_000_000_000)
    return F.when(whole, F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)")))


@built_once
def _aq_candidate_columns() -> list[Column]:
    v = F.col("v")
    measures = []
    for col, path in _aq_paths():
        p, s = AIR_QUALITY_DECIMALS[col]
        measures.append(round_to_decimal(J.get(v, path, "decimal(38,17)"), p, s).alias(col))
        measures.append(J.get(v, path, "double").isNotNull().alias(f"_has_{col}"))
    return [
        F.col("call_id"), F.col("execution_id"), F.col("called_at"),
        J.get(v, "$.data.time.s", "string").try_cast("timestamp_ntz").alias("measured_at"),
        J.get(v, "$.data.idx", "int").alias("station_id"),
        J.get(v, "$.data.city.name", "string").alias("city_name"),
        F.col("req_country").alias("country_code"),
        round_to_int(J.get(v, "$.data.aqi", "decimal(38,17)")).alias("aqi"),
        J.get(v, "$.data.dominentpol", "string").alias("dominant_pollutant"),
        *measures,
    ]


def filter_valid_measurements(calls: DataFrame) -> DataFrame:
    """Usable air-quality measurements in the 18 history columns, one row per surviving call."""
    return air_quality_candidates(calls).select("call_id", *AIR_QUALITY_COLUMNS)


def _violations(not_null: tuple[str, ...], decimals: dict[str, tuple[int, int]],
                lengths: dict[str, int]) -> Column:
    checks = []
    for c in not_null:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit(NOT_NULL).alias("rule"))))
    for c in decimals:
        bad = F.col(f"_has_{c}") & F.col(c).isNull()
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit(PRECISION).alias("rule"))))
    for c, limit in lengths.items():
        checks.append(F.when(F.length(c) > limit, F.struct(F.lit(c).alias("column_name"), F.lit(LENGTH).alias("rule"))))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def with_violations(rows: DataFrame, kind: str) -> DataFrame:
    """Add ``_violations``: the array of (column_name, rule) problems of each row.

    As in ``with_parsed``, a one-element ``explode`` keeps filters on the result
    above it. Pushed below the typed columns, such a filter would repeat all their
    expressions, and the optimizer would derive a condition for every mix of columns
    and expressions: more than a driver's memory holds.
    """
    return rows.select("*", F.explode(F.array(_violation_check(kind))).alias("_violations"))


@built_once
def _violation_check(kind: str) -> Column:
    if kind == AIR_QUALITY:
        return _violations(("station_id", "measured_at"), AIR_QUALITY_DECIMALS, AIR_QUALITY_LENGTHS)
    return _violations(("measured_at", "city"), WEATHER_DECIMALS, {})


def violation_rows(rows: DataFrame, kind: str) -> DataFrame:
    """One row per (call_id, column) violation: ``call_id``, ``column_name``, ``rule``."""
    flagged = with_violations(rows, kind)
    return (flagged.select("call_id", F.explode("_violations").alias("x"))
            .select("call_id", F.col("x.column_name").alias("column_name"), F.col("x.rule").alias("rule")))


def conform_to_schema(calls: DataFrame) -> DataFrame:
    """Every NOT NULL, precision and length violation of the usable air-quality rows."""
    return violation_rows(air_quality_candidates(calls), AIR_QUALITY)


def loadable(rows: DataFrame, kind: str) -> DataFrame:
    """Rows without any schema violation (the quarantine keeps the others)."""
    return with_violations(rows, kind).where(F.size("_violations") == 0).drop("_violations")


def quarantined(rows: DataFrame, kind: str) -> DataFrame:
    """Rows with at least one violation, with the violations as an array."""
    return with_violations(rows, kind).where(F.size("_violations") > 0)


def flatten_weather(calls: DataFrame) -> DataFrame:
    """One row per successful weather call with an object body: coordinates from the body, place from the request."""
    return _parsed(calls, WEATHER).select(*_weather_flat_columns())


@built_once
def _weather_flat_columns() -> list[Column]:
    v = F.col("v")
    return [
        F.col("call_id"),
        J.get(v, "$.current.time", "string").try_cast("timestamp_ntz").alias("measured_at"),
        F.col("req_country").alias("country"), F.col("req_city").alias("city"),
        J.get(v, "$.latitude", "double").alias("latitude"), J.get(v, "$.longitude", "double").alias("longitude"),
        *[J.get(v, f"$.current.{key}", "double").alias(col) for key, col, _, _ in WEATHER_MEASURES],
        J.get(v, "$.current.weather_code", "int").alias("weather_code"),
    ]


def weather_candidates(calls: DataFrame) -> DataFrame:
    """Usable weather observations, typed, with presence flags for the schema checks.

    Kept: ``ok`` calls with status 200 whose body is an object with a
    non-null ``current.time``.
    """
    rows = _parsed(calls, WEATHER).where(F.col("status") == 200).where(weather_usable(F.col("v")))
    return rows.select(*_weather_candidate_columns())


@built_once
def _weather_candidate_columns() -> list[Column]:
    v = F.col("v")
    cols = []
    for col, path in [("latitude", "$.latitude"), ("longitude", "$.longitude")] + \
            [(c, f"$.current.{k}") for k, c, _, _ in WEATHER_MEASURES]:
        p, s = WEATHER_DECIMALS[col]
        cols.append(round_to_decimal(J.get(v, path, "decimal(38,17)"), p, s).alias(col))
        cols.append(J.get(v, path, "double").isNotNull().alias(f"_has_{col}"))
    return [
        F.col("call_id"), F.col("execution_id"), F.col("called_at"),
        J.get(v, "$.current.time", "string").try_cast("timestamp_ntz").alias("measured_at"),
        F.col("req_country").alias("country"), F.col("req_city").alias("city"),
        *cols,
        round_to_int(J.get(v, "$.current.weather_code", "decimal(38,17)")).alias("weather_code"),
    ]


@built_once
def _aq_usable_v() -> Column:
    return air_quality_usable(F.col("v"))


def air_quality_has_data(v: Column) -> Column:
    """An air-quality body (as a variant) with status ``ok`` and an object ``data``."""
    return (J.get(v, "$.status", "string") == "ok") & J.is_object(J.field(v, "$.data"))


def air_quality_usable(v: Column) -> Column:
    """An air-quality body with data, a numeric ``aqi`` (not ``-``) and a non-empty ``time.s``."""
    return (air_quality_has_data(v) & J.is_number(v, "$.data.aqi")
            & (F.coalesce(F.length(J.get(v, "$.data.time.s", "string")), F.lit(0)) > 0))


def weather_usable(v: Column) -> Column:
    """A weather body with a non-null ``current.time``."""
    return J.get(v, "$.current.time", "string").isNotNull()


def extraction_counts(calls: DataFrame) -> DataFrame:
    """Per run and feed: calls, ``ok`` calls, calls with data, valid records and errors.

    One pass over the calls: each body is parsed once and every flag is a
    column, so the counts are a single partial/final aggregation.
    """
    aq = F.col("feed") == AIR_QUALITY
    obj = F.col("ok") & J.is_object(F.col("v"))
    with_data = obj & F.when(aq, air_quality_has_data(F.col("v"))).otherwise(F.lit(True))
    valid = (obj & (F.col("status") == 200)
             & F.when(aq, air_quality_usable(F.col("v"))).otherwise(weather_usable(F.col("v"))))
    flags = J.with_parsed(calls.select("execution_id", "feed", "ok", "status", "body"), "body") \
        .select("execution_id", "feed", "ok", F.coalesce(with_data, F.lit(False)).alias("_data"),
                F.coalesce(valid, F.lit(False)).alias("_valid"))
    return (flags.groupBy("execution_id", "feed")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if("ok").alias("calls_ok"),
                 F.count_if("_data").alias("calls_with_data"), F.count_if("_valid").alias("valid_records"))
            .withColumn("errors", F.col("calls") - F.col("calls_with_data")))


def api_call_health(calls: DataFrame) -> DataFrame:
    """Per feed and day of ``called_at``: calls, failures, transport failures, retries and latency."""
    return (calls.groupBy("feed", F.to_date("called_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(~F.col("ok")).alias("failures"),
                 F.count_if(F.col("status") == 0).alias("transport_failures"),
                 F.count_if(F.col("attempts") > 1).alias("retried"),
                 F.avg("elapsed_ms").cast("double").alias("mean_elapsed_ms"),
                 F.max("elapsed_ms").alias("max_elapsed_ms")))
