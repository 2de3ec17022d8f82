"""Water-meter consolidation and analytics.

Nine staging extracts (readings, indices, backflow, alarms and master data)
are consolidated into audited histories with ``consolidate_latest``: per
key the latest extract wins, ties broken by a table-specific column.
Serials and codes are trimmed of surrounding white space (case kept) and a
row with a NULL or empty key part is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerline.functions.json import parse
from layerline.functions.labels import backflow_severity
from layerline.functions.text import trimmed
from layerline.operators.loads import consolidate_latest, first_run_counts
from layerline.operators.sequences import asof_latest, with_previous


@dataclass(frozen=True)
class MeterTable:
    """How one staging extract is keyed and consolidated.

    ``keys`` are the history key; ``normalize`` maps a key column to the
    expression that cleans it (trim, case) before keying; ``attributes`` are
    copied from the winning row; ``tie_break`` decides between rows of the
    same extract time (greatest wins, NULL lowest).
    """

    name: str
    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    tie_break: tuple = ()
    normalize: dict = field(default_factory=dict)
    time_col: str | None = None


def _trim(c: str) -> Column:
    return trimmed(c)


SERIAL = {"meter_serial": lambda: _trim("meter_serial")}

METER_TABLES = {
    "meter_telemetry": MeterTable("meter_telemetry", ("meter_serial", "timestamp_utc"),
                                  ("timestamp_iso", "index_value", "index_value_str"), ("index_value",), SERIAL,
                                  "timestamp_utc"),
    "periodic_indices": MeterTable("periodic_indices", ("meter_serial", "timestamp_utc"), ("index_value",),
                                   ("index_value",), SERIAL, "timestamp_utc"),
    "manual_reads": MeterTable("manual_reads", ("meter_serial", "timestamp_utc"),
                               ("timestamp_iso", "index_value", "comment"), ("index_value",), SERIAL, "timestamp_utc"),
    "daily_backflow": MeterTable("daily_backflow", ("meter_serial", "date"),
                                 ("last_index", "backflow_volume", "backflow_count"), ("backflow_volume",), SERIAL,
                                 "date"),
    "alarm_days": MeterTable("alarm_days", ("meter_serial", "alarm_date"), ("alarm_types",), ("alarm_types",),
                             SERIAL, "alarm_date"),
    "radio_alarms": MeterTable("radio_alarms", ("meter_serial", "alarm_date", "alarm_type"), ("alarm_description",),
                               ("_description_length",),
                               {**SERIAL, "alarm_type": lambda: F.upper(_trim("alarm_type"))}, "alarm_date"),
    "meters": MeterTable("meters", ("meter_serial",),
                         ("account_ref", "format", "units", "collection_method", "installation_date", "route_code",
                          "raw_data"), ("raw_data",), SERIAL),
    "accounts": MeterTable("accounts", ("account_ref",),
                           ("account_name", "address", "address_postcode", "phone_number", "customer_email",
                            "raw_data"), ("raw_data",), {"account_ref": lambda: _trim("account_ref")}),
    "routes": MeterTable("routes", ("route_code",), ("route_name", "meter_serials", "raw_data"), ("raw_data",),
                         {"route_code": lambda: _trim("route_code")}),
}


def normalized(staged: DataFrame, spec: MeterTable) -> DataFrame:
    """Clean the key columns and add ``_key_ok`` (no key part NULL or empty)."""
    df = staged
    for col, expr in spec.normalize.items():
        df = df.withColumn(col, expr())
    if spec.name == "radio_alarms":
        df = df.withColumn("_description_length", F.length("alarm_description"))
    ok = F.lit(True)
    for k in spec.keys:
        c = F.col(k)
        ok = ok & c.isNotNull()
        if dict(df.dtypes)[k] == "string":
            ok = ok & (c != "")
    return df.withColumn("_key_ok", ok)


def valid_rows(staged: DataFrame, spec: MeterTable) -> DataFrame:
    """Staging rows with a complete key, keys cleaned."""
    return normalized(staged, spec).where(F.col("_key_ok")).drop("_key_ok")


def consolidate(staged: DataFrame, spec: MeterTable) -> DataFrame:
    """The audited history of one extract table: one row per key, latest extract winning."""
    return consolidate_latest(valid_rows(staged, spec), list(spec.keys), list(spec.attributes), list(spec.tie_break))


def merge_counts_by_run(staged: DataFrame, spec: MeterTable) -> DataFrame:
    """Per extract run, runs in order of earliest ``extracted_at``: keys staged, inserted, updated, total."""
    runs = staged.groupBy("execution_id").agg(F.min("extracted_at").alias("run_ts"))
    rows = valid_rows(staged, spec).select(*spec.keys, "execution_id").join(runs, "execution_id")
    counts = first_run_counts(rows, list(spec.keys), ["run_ts", "execution_id"])
    w = Window.orderBy("run_ts", "execution_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("updated", F.col("staged_keys") - F.col("inserted"))
            .withColumn("total", F.sum("inserted").over(w).cast("bigint"))
            .select("execution_id", "staged_keys", "inserted", "updated", "total"))


def quality_report(staged: DataFrame, spec: MeterTable) -> DataFrame:
    """One row: rows, rows with a NULL or empty key part, keys seen more than once, history rows.

    One aggregation per key (partial on the map side), then one global
    aggregation of those per-key counts.
    """
    per_key = normalized(staged, spec).groupBy("_key_ok", *spec.keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.lit(spec.name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~F.col("_key_ok"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col("_key_ok") & (F.col("_n") > 1)).alias("duplicate_keys"),
        F.count_if(F.col("_key_ok")).alias("history_rows"))


def late_arrivals(staged: DataFrame, table_name: str, time_col: str) -> DataFrame:
    """Per delay in whole days (rounded down) from a row's own time to its extract: staged rows."""
    t = F.col(time_col).cast("timestamp_ntz")
    micros = F.unix_micros(F.col("extracted_at").cast("timestamp")) - F.unix_micros(t.cast("timestamp"))
    delay = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return (staged.where(F.col(time_col).isNotNull())
            .groupBy(delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "delay_days", "rows"))


def daily_consumption(readings: DataFrame) -> DataFrame:
    """Per meter and day: readings, minimum and maximum index, their difference, first and last time.

    NULL indices count as readings but are ignored by minimum and maximum.
    """
    return (readings.groupBy("meter_serial", F.to_date("timestamp_utc").alias("fecha"))
            .agg(F.count(F.lit(1)).alias("num_lecturas"), F.min("index_value").alias("index_inicio"),
                 F.max("index_value").alias("index_fin"), F.min("timestamp_utc").alias("primera_lectura"),
                 F.max("timestamp_utc").alias("ultima_lectura"))
            .withColumn("consumo_dia", F.col("index_fin") - F.col("index_inicio"))
            .select("meter_serial", "fecha", "num_lecturas", "index_inicio", "index_fin", "consumo_dia",
                    "primera_lectura", "ultima_lectura"))


def latest_reading(readings: DataFrame) -> DataFrame:
    """The newest reading of every meter, its index as is (NULL included)."""
    return (readings.groupBy("meter_serial")
            .agg(F.max(F.struct("timestamp_utc", "index_value")).alias("_l"))
            .select("meter_serial", "_l.timestamp_utc", "_l.index_value"))


def with_severity(backflow: DataFrame) -> DataFrame:
    """Meter-days with reverse flow (volume > 0), labelled by severity, newest and largest first."""
    return (backflow.where(F.col("backflow_volume") > 0)
            .select("meter_serial", "date", "last_index", "backflow_volume", "backflow_count",
                    backflow_severity(F.col("backflow_volume")).alias("severidad"))
            .orderBy(F.desc("date"), F.desc("backflow_volume"), "meter_serial"))


def recent_backflow(backflow: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per meter, for reverse-flow days on or after ``as_of - days``: days, volume, events, peak, last date."""
    since = F.date_sub(F.to_date(F.lit(as_of)), days)
    return (backflow.where((F.col("backflow_volume") > 0) & (F.col("date") >= since))
            .groupBy("meter_serial")
            .agg(F.count(F.lit(1)).alias("dias_con_backflow"),
                 F.sum("backflow_volume").cast("decimal(25,3)").alias("backflow_total"),
                 F.sum("backflow_count").cast("bigint").alias("eventos_total"),
                 F.max("backflow_volume").alias("backflow_maximo"), F.max("date").alias("ultima_fecha")))


def meter_resets(readings: DataFrame) -> DataFrame:
    """Every reading whose index is below the previous non-NULL reading of the same meter."""
    rows = readings.where(F.col("index_value").isNotNull()).select("meter_serial", "timestamp_utc", "index_value")
    prev = with_previous(rows, ["meter_serial"], "timestamp_utc", ["index_value"])
    return (prev.where(F.col("index_value") < F.col("previous_index_value"))
            .select("meter_serial", "timestamp_utc", F.col("previous_timestamp_utc").alias("previous_at"),
                    F.col("previous_index_value").alias("previous_index"), "index_value",
                    (F.col("previous_index_value") - F.col("index_value")).alias("drop")))


def reading_gaps(readings: DataFrame, gap_hours: float = 24) -> DataFrame:
    """Consecutive readings of a meter more than ``gap_hours`` apart."""
    rows = readings.select("meter_serial", "timestamp_utc")
    prev = with_previous(rows, ["meter_serial"], "timestamp_utc", [])
    hours = (F.unix_micros(F.col("timestamp_utc").cast("timestamp"))
             - F.unix_micros(F.col("previous_timestamp_utc").cast("timestamp"))) / F.lit(3_600_000_000.0)
    return (prev.withColumn("gap_hours_len", hours.cast("double"))
            .where(F.col("gap_hours_len") > gap_hours)
            .select("meter_serial", F.col("previous_timestamp_utc").alias("gap_start"),
                    F.col("timestamp_utc").alias("gap_end"), "gap_hours_len"))


def manual_vs_telemetry(manual: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Each manual read beside the latest telemetry reading of the same meter at or before it."""
    left = manual.select("meter_serial", F.col("timestamp_utc").alias("read_at"),
                         F.col("index_value").alias("manual_index"))
    right = telemetry.select("meter_serial", F.col("timestamp_utc").alias("telemetry_at"),
                             F.col("index_value").alias("telemetry_index"))
    matched = asof_latest(left, right, ["meter_serial"], "read_at", "telemetry_at", ["telemetry_index"])
    return matched.withColumn("difference", F.col("manual_index") - F.col("telemetry_index"))


def route_daily_consumption(daily: DataFrame, meters: DataFrame) -> DataFrame:
    """Daily consumption per current route; meters without a route or unknown go to route NULL."""
    routes = meters.select("meter_serial", "route_code")
    return (daily.join(routes, "meter_serial", "left")
            .groupBy("route_code", "fecha")
            .agg(F.count(F.lit(1)).alias("meters"), F.sum("consumo_dia").cast("bigint").alias("consumption")))


def account_monthly_consumption(daily: DataFrame, meters: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly consumption per known account, meters assigned by their current account."""
    owner = meters.select("meter_serial", "account_ref").where(F.col("account_ref").isNotNull())
    known = accounts.select("account_ref")
    return (daily.join(owner, "meter_serial").join(known, "account_ref", "left_semi")
            .groupBy("account_ref", F.trunc("fecha", "month").alias("month"))
            .agg(F.count_distinct("meter_serial").alias("meters"),
                 F.sum("consumo_dia").cast("bigint").alias("consumption")))


def alarm_codes(alarm_days: DataFrame) -> DataFrame:
    """(meter, day, code) from daily alarm lists: JSON arrays parsed, codes trimmed and upper-cased."""
    codes = F.try_variant_get(parse(F.col("alarm_types")), "$", "array<string>")
    return (alarm_days.select("meter_serial", "alarm_date", F.explode(codes).alias("alarm_type"))
            .select("meter_serial", "alarm_date", F.upper(trimmed("alarm_type")).alias("alarm_type"))
            .where(F.col("alarm_type").isNotNull() & (F.col("alarm_type") != "")))


def alarm_type_daily_counts(alarm_days: DataFrame, radio_alarms: DataFrame) -> DataFrame:
    """Per day and alarm code: distinct meters raising it, and which source listed it."""
    lists = alarm_codes(alarm_days).withColumn("_src", F.lit(1))
    radio = radio_alarms.select("meter_serial", "alarm_date", "alarm_type").withColumn("_src", F.lit(2))
    per_meter = (lists.unionByName(radio).groupBy("alarm_date", "alarm_type", "meter_serial")
                 .agg(F.bit_or("_src").alias("_src")))
    return (per_meter.groupBy("alarm_date", "alarm_type")
            .agg(F.count(F.lit(1)).alias("meters"), F.bit_or("_src").alias("_src"))
            .select("alarm_date", "alarm_type", "meters",
                    F.when(F.col("_src") == 3, "both").when(F.col("_src") == 1, "list").otherwise("radio")
                    .alias("source")))


def route_members(routes: DataFrame) -> DataFrame:
    """(route_code, meter_serial) from the route lists, serials trimmed, each pair once."""
    return (routes.select("route_code", F.explode(F.array_distinct(
        F.transform(F.coalesce("meter_serials", F.array().cast("array<string>")), trimmed)))
        .alias("meter_serial"))
        .where(F.col("meter_serial").isNotNull() & (F.col("meter_serial") != "")))


def unknown_meter_references(sources: dict[str, DataFrame], meters: DataFrame) -> DataFrame:
    """Per source and serial absent from the meter master data: referencing rows.

    ``sources`` maps a label to a DataFrame with a ``meter_serial`` column,
    one row per reference.
    """
    known = meters.select("meter_serial")
    out = None
    for label, df in sources.items():
        part = (df.select("meter_serial").join(known, "meter_serial", "left_anti")
                .groupBy("meter_serial").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(label).alias("source"), "meter_serial", "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def route_membership_mismatch(routes: DataFrame, meters: DataFrame) -> DataFrame:
    """(meter, route) pairs where the route lists and the meter master data disagree."""
    listed = route_members(routes).withColumn("in_route_list", F.lit(True))
    master = (meters.where(F.col("route_code").isNotNull()).select("meter_serial", "route_code")
              .withColumn("in_meter_master", F.lit(True)))
    both = listed.join(master, ["meter_serial", "route_code"], "full_outer")
    return (both.select("meter_serial", "route_code",
                        F.coalesce("in_route_list", F.lit(False)).alias("in_route_list"),
                        F.coalesce("in_meter_master", F.lit(False)).alias("in_meter_master"))
            .where(F.col("in_route_list") != F.col("in_meter_master")))


def reporting_meters_daily(readings: Sequence[DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct meters reporting each day, over raw reading extracts.

    HyperLogLog++ with relative standard deviation ``rsd``: 0.01 keeps the
    error within 2% for about 95% of days, with a fixed-size sketch per day
    merged across partitions.
    """
    rows = None
    for df in readings:
        part = df.select(trimmed("meter_serial").alias("meter_serial"), F.to_date("timestamp_utc").alias("day"))
        rows = part if rows is None else rows.unionByName(part)
    return (rows.where(F.col("meter_serial").isNotNull() & (F.col("meter_serial") != "") & F.col("day").isNotNull())
            .groupBy("day").agg(F.approx_count_distinct("meter_serial", rsd).alias("meters")))


def top_alarm_meters(radio_alarms: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` meters with most consolidated radio alarms (ties: smaller serial).

    Counts are exact: a partial aggregation per meter, then a top-k.
    """
    return (radio_alarms.groupBy("meter_serial").agg(F.count(F.lit(1)).alias("alarms"))
            .orderBy(F.desc("alarms"), "meter_serial").limit(n))


def consumption_anomalies(daily: DataFrame, backflow: DataFrame, z: float = 3.0, min_days: int = 7) -> DataFrame:
    """Meter-days that look abnormal: unusually high consumption or heavy reverse flow.

    - ``HIGH_CONSUMPTION``: a day's consumption more than ``z`` standard
      deviations above the meter's mean daily consumption; a possible leak
      or burst. A meter with fewer than ``min_days`` days with an index is
      compared with all meters' consumption of the same day.
    - ``REVERSE_FLOW``: a consolidated backflow volume above 10 m3.

    Columns: ``meter_serial``, ``fecha``, ``kind``, ``value`` and the
    ``baseline`` it was compared with. Per-meter statistics are an
    aggregation, so a meter with many days is summarised before it meets
    its own rows.
    """
    stats = daily.groupBy("meter_serial").agg(
        F.avg("consumo_dia").alias("_mean"), F.stddev_samp("consumo_dia").alias("_sd"),
        F.count("consumo_dia").alias("_days"))
    that_day = daily.groupBy("fecha").agg(F.avg("consumo_dia").alias("_day_mean"), F.stddev_samp("consumo_dia").alias("_day_sd"))
    short = F.col("_days") < min_days
    high = (daily.join(stats, "meter_serial").join(that_day, "fecha")
            .withColumn("_mean", F.when(short, F.col("_day_mean")).otherwise(F.col("_mean")))
            .withColumn("_sd", F.when(short, F.col("_day_sd")).otherwise(F.col("_sd")))
            .where((F.col("_sd") > 0) & (F.col("consumo_dia") > F.col("_mean") + z * F.col("_sd")))
            .select("meter_serial", "fecha", F.lit("HIGH_CONSUMPTION").alias("kind"),
                    F.col("consumo_dia").cast("double").alias("value"), F.col("_mean").cast("double").alias("baseline")))
    reverse = (backflow.where(F.col("backflow_volume") > 10)
               .select("meter_serial", F.col("date").alias("fecha"), F.lit("REVERSE_FLOW").alias("kind"),
                       F.col("backflow_volume").cast("double").alias("value"), F.lit(10.0).alias("baseline")))
    return high.unionByName(reverse)
