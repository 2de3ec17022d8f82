"""Country jobs over the landed ``country_feed`` table.

Runs are applied in order of their earliest ``fetched_at`` (``run_ts``,
ties by ``execution_id``), starting from an empty history. The replay
queries compute the history after all runs in one set-based pass
(``replay_versioned``); ``layerline.plans.warehouse`` loads runs as they land,
with staging, quarantine and a run log, and gives the same history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.operators import countries as C
from layerline.operators.graph import connected_components
from layerline.operators.loads import keep_one, replay_versioned
from layerline.session import stored
from layerline.sources import country_feed as CF
from layerline.sources.tables import read_table

RUN_ORDER = ["run_ts", "execution_id"]
SCD2_AT = "2025-09-01 00:00:00"


def feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "country_feed")


def joined_runs(country_feed: DataFrame) -> DataFrame:
    """Each run's joined 22-attribute rows, with ``run_ts``; at most one row per run and code.

    Records are judged by every rejection rule, as a load stages them.
    """
    slices = [C.latest_record_per_code(CF.stage_slice(country_feed, s).drop("fetched_at")) for s in CF.COUNTRY_SLICES]
    keys = ["execution_id", "code_iso3"]
    b = slices[0].select("execution_id", *CF.BASIC_COLUMNS)
    g = slices[1].select("execution_id", *CF.GEO_COLUMNS).drop("code_iso2")
    c = slices[2].select("execution_id", *CF.CULTURE_COLUMNS).drop("code_iso2")
    joined = b.join(g, keys).join(c, keys)
    return joined.join(CF.run_times(country_feed), "execution_id").select(
        "execution_id", "run_ts", *CF.COUNTRY_ATTRIBUTES)


def full_runs(country_feed: DataFrame) -> DataFrame:
    """Each run's valid full-slice rows, the highest ``record_no`` per code, with ``run_ts``."""
    staged = CF.stage_slice(country_feed, CF.FULL_SLICE).drop("fetched_at")
    latest = C.latest_record_per_code(staged).drop("record_no")
    return latest.join(CF.run_times(country_feed), "execution_id").select(
        "execution_id", "run_ts", *CF.COUNTRY_ATTRIBUTES)


def country_history(country_feed: DataFrame) -> DataFrame:
    """The versioned country history after every run (one row per code ever joined)."""
    return replay_versioned(joined_runs(country_feed), ["code_iso3"], [a for a in CF.COUNTRY_ATTRIBUTES
                                                                       if a != "code_iso3"], RUN_ORDER) \
        .select(*CF.COUNTRY_ATTRIBUTES, "first_loaded_at", "last_updated_at", "version")


def merge_counts_per_run(joined: DataFrame) -> DataFrame:
    """Per run: codes joined, codes new to the history, codes updated, history size afterwards.

    One row per run; the running total is a window over runs only.
    """
    first = (joined.groupBy("code_iso3").agg(F.min(F.struct(*RUN_ORDER)).alias("_r"))
             .groupBy(F.col("_r.execution_id").alias("execution_id")).agg(F.count(F.lit(1)).alias("inserted")))
    per_run = joined.groupBy("execution_id", "run_ts").agg(F.count(F.lit(1)).alias("combined"))
    w = Window.orderBy(*RUN_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_run.join(first, "execution_id", "left")
            .withColumn("inserted", F.coalesce("inserted", F.lit(0)).cast("bigint"))
            .withColumn("updated", F.col("combined") - F.col("inserted"))
            .withColumn("total", F.sum("inserted").over(w).cast("bigint"))
            .select("execution_id", "run_ts", "combined", "inserted", "updated", "total"))


# Queries over a folder of landed tables ------------------------------------------------------------


def load_countries(spark: SparkSession, base: str) -> DataFrame:
    """Replay every landed country run into the versioned country history."""
    return country_history(feed(spark, base))


def load_countries_single(spark: SparkSession, base: str) -> DataFrame:
    """The country history loaded from single full-payload records instead of three slices."""
    rows = full_runs(feed(spark, base))
    return replay_versioned(rows, ["code_iso3"], [a for a in CF.COUNTRY_ATTRIBUTES if a != "code_iso3"],
                            RUN_ORDER).select(*CF.COUNTRY_ATTRIBUTES, "first_loaded_at", "last_updated_at", "version")


def region_runs(country_feed: DataFrame, regions=C.REGIONS) -> DataFrame:
    """Per run and listed region: the statistics of that run's region responses (zeros when none)."""
    region_slices = [CF.REGION_SLICE_PREFIX + r for r in regions]
    runs = (country_feed.where(F.col("slice").isin(*region_slices)).select("execution_id").distinct()
            .join(CF.run_times(country_feed), "execution_id"))
    stats = C.region_statistics(CF.region_records(country_feed, tuple(regions)), ["execution_id"], F.col("region"))
    return C.fill_regions(runs, stats, ["execution_id"], regions).join(runs, "execution_id")


def load_region_stats(spark: SparkSession, base: str) -> DataFrame:
    """Region statistics of every run, upserted in run order into a versioned region history."""
    rows = region_runs(feed(spark, base))
    return replay_versioned(rows, ["region"], C.REGION_STAT_COLUMNS, RUN_ORDER)


def read_country_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Every landed country record parsed against the country schema, text kept."""
    return CF.read_country_payloads(feed(spark, base))


def quarantine_country_records(spark: SparkSession, base: str) -> DataFrame:
    """Landed country records that cannot be staged, with one reason each."""
    return CF.quarantine_country_records(feed(spark, base))


def select_country_fields(spark: SparkSession, base: str) -> DataFrame:
    """Every landed country record reduced to the field set of the request it answered."""
    return CF.select_country_fields(feed(spark, base))


def flatten_country_basic(spark: SparkSession, base: str) -> DataFrame:
    return CF.flatten_country_basic(feed(spark, base))


def flatten_country_geo(spark: SparkSession, base: str) -> DataFrame:
    return CF.flatten_country_geo(feed(spark, base))


def flatten_country_culture(spark: SparkSession, base: str) -> DataFrame:
    return CF.flatten_country_culture(feed(spark, base))


def flatten_country_full(spark: SparkSession, base: str) -> DataFrame:
    return CF.flatten_country_full(feed(spark, base))


def combine_country_slices(spark: SparkSession, base: str) -> DataFrame:
    """Each run's basic, geo and culture rows joined into one 22-column row per code."""
    f = feed(spark, base)
    return C.combine_country_slices(CF.flatten_country_basic(f), CF.flatten_country_geo(f),
                                    CF.flatten_country_culture(f))


def country_merge_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per country run: codes combined, inserted and updated, and the history size afterwards."""
    return merge_counts_per_run(joined_runs(feed(spark, base)))


def changed_rows(spark: SparkSession, base: str) -> DataFrame:
    return C.changed_rows(load_countries(spark, base))


def completeness_probe(spark: SparkSession, base: str) -> DataFrame:
    return C.completeness_probe(load_countries(spark, base))


def lookup_countries(spark: SparkSession, base: str) -> DataFrame:
    """Countries whose common name contains 'la', ignoring case."""
    return C.lookup_countries(load_countries(spark, base), "name", "la")


def region_stats(spark: SparkSession, base: str) -> DataFrame:
    return C.region_stats(load_countries(spark, base))


def region_summary(spark: SparkSession, base: str) -> DataFrame:
    return C.region_summary(load_countries(spark, base))


def top_regions(spark: SparkSession, base: str) -> DataFrame:
    return C.top_regions(region_stats(spark, base))


def staging_drift(spark: SparkSession, base: str) -> DataFrame:
    """Codes whose last run's staged population differs from the history before that run."""
    joined = stored(joined_runs(feed(spark, base)).select("code_iso3", "name_common", "population", *RUN_ORDER), "joined-runs")
    last = joined.groupBy().agg(F.max(F.struct(*RUN_ORDER)).alias("_last"))
    tagged = joined.join(last, F.struct(*RUN_ORDER) == F.col("_last"), "left") \
        .withColumn("_is_last", F.col("_last").isNotNull())
    before = tagged.where(~F.col("_is_last")).drop("_last", "_is_last")
    history = replay_versioned(before, ["code_iso3"], ["name_common", "population"], RUN_ORDER)
    staging = tagged.where(F.col("_is_last")).select("code_iso3", "name_common", "population")
    return C.staging_drift(staging, history)


def population_change_alerts(spark: SparkSession, base: str) -> DataFrame:
    return C.population_change_alerts(joined_runs(feed(spark, base)), 0.03)


def country_scd2_history(spark: SparkSession, base: str) -> DataFrame:
    """Every change of a country as a validity interval."""
    return C.scd2_history(joined_runs(feed(spark, base)), ["code_iso3"], CF.COUNTRY_ATTRIBUTES)


def country_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Country attributes in force on 2025-09-01."""
    return C.as_of(country_scd2_history(spark, base), SCD2_AT).select(
        "code_iso3", "name_common", "population", "region")


def capital_lookup_keys(spark: SparkSession, base: str) -> DataFrame:
    return C.capital_lookup_keys(load_countries(spark, base))


def language_country_counts(spark: SparkSession, base: str) -> DataFrame:
    return C.language_country_counts(load_countries(spark, base))


def border_components(spark: SparkSession, base: str) -> DataFrame:
    """Countries grouped into land-connected components through their border lists."""
    history = load_countries(spark, base).select("code_iso3", "borders").cache()
    nodes = history.select(F.col("code_iso3").alias("node"))
    edges = history.select(F.col("code_iso3").alias("src"), F.explode("borders").alias("dst"))
    comp = connected_components(nodes, edges)
    history.unpersist()
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("code_iso3"), "component", "size")
