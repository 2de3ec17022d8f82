"""Country dimension operators: the slice join, region statistics and reports.

Inputs are the staging projections of ``layerline.sources.country_feed`` and
the versioned country history (one row per ``code_iso3``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerline.functions.numeric import mean_rounded_twice, round_to_decimal
from layerline.functions.text import trimmed
from layerline.operators.loads import keep_one
from layerline.sources.country_feed import BASIC_COLUMNS, COUNTRY_ATTRIBUTES, CULTURE_COLUMNS, GEO_COLUMNS

# The regions the region statistics cover, as lower-case request values.
REGIONS = ("africa", "americas", "asia", "europe", "oceania")


def latest_record_per_code(staged: DataFrame) -> DataFrame:
    """Within each run, a code repeated in one slice keeps its highest ``record_no``."""
    return keep_one(staged, ["execution_id", "code_iso3"], ["record_no"], last=True)


def combine_country_slices(basic: DataFrame, geo: DataFrame, culture: DataFrame) -> DataFrame:
    """Inner-join each run's basic, geo and culture rows on ``code_iso3``; ISO2 from basic.

    A code missing from any slice of a run gives no row for that run.
    """
    keys = ["execution_id", "code_iso3"]
    b = latest_record_per_code(basic.select("execution_id", "record_no", *BASIC_COLUMNS)).drop("record_no")
    g = latest_record_per_code(geo.select("execution_id", "record_no", *GEO_COLUMNS)).drop("record_no", "code_iso2")
    c = latest_record_per_code(culture.select("execution_id", "record_no", *CULTURE_COLUMNS)).drop(
        "record_no", "code_iso2")
    return b.join(g, keys).join(c, keys).select("execution_id", *COUNTRY_ATTRIBUTES)


def region_statistics(rows: DataFrame, group_cols: Sequence[str], region: Column) -> DataFrame:
    """Country count, population and area totals, rounded mean population and flag counts.

    NULL population or area adds 0 but the row still counts in the mean.
    """
    total_pop = F.coalesce(F.sum("population"), F.lit(0)).cast("bigint")
    count = F.count(F.lit(1))
    return (rows.withColumn("region", region)
            .groupBy(*group_cols, "region")
            .agg(count.cast("int").alias("total_countries"),
                 total_pop.alias("total_population"),
                 mean_rounded_twice(total_pop, count).alias("avg_population"),
                 round_to_decimal(F.coalesce(F.sum("area"), F.lit(0)), 15, 2).alias("total_area"),
                 F.count_if(F.col("landlocked")).cast("int").alias("landlocked_count"),
                 F.count_if(F.col("independent")).cast("int").alias("independent_count"),
                 F.count_if(F.col("un_member")).cast("int").alias("un_member_count")))


REGION_STAT_COLUMNS = ["total_countries", "total_population", "avg_population", "total_area",
                       "landlocked_count", "independent_count", "un_member_count"]


def fill_regions(groups: DataFrame, stats: DataFrame, group_cols: Sequence[str],
                 regions: Sequence[str] = REGIONS) -> DataFrame:
    """One row per group and listed region; a region without rows gets zeros.

    ``groups`` lists the groups (for example runs); each is paired with the
    listed regions by exploding a literal array, so no join multiplies rows.
    """
    wanted = groups.select(*group_cols, F.explode(F.array(*[F.lit(r) for r in regions])).alias("region"))
    zero = {"total_countries": 0, "total_population": 0, "avg_population": 0, "total_area": 0,
            "landlocked_count": 0, "independent_count": 0, "un_member_count": 0}
    joined = wanted.join(stats, [*group_cols, "region"], "left")
    cols = []
    for c in REGION_STAT_COLUMNS:
        dtype = dict(stats.dtypes)[c]
        cols.append(F.coalesce(F.col(c), F.lit(zero[c]).cast(dtype)).alias(c))
    return joined.select(*group_cols, "region", *cols)


def region_stats(history: DataFrame, regions: Sequence[str] = REGIONS) -> DataFrame:
    """Per listed region (lower-cased ``region`` of the history): counts, totals and flags."""
    rows = history.select("region", "population", "area", "landlocked", "independent", "un_member") \
        .where(F.lower("region").isin(*regions))
    stats = region_statistics(rows.withColumn("_g", F.lit(1)), ["_g"], F.lower("region"))
    one = history.sparkSession.range(1).select(F.lit(1).alias("_g"))
    return fill_regions(one, stats, ["_g"], regions).drop("_g")


def region_summary(history: DataFrame) -> DataFrame:
    """Per region value as stored (NULL is a group): count, population sum/max/mean, mean area."""
    return history.groupBy("region").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("population").cast("bigint").alias("population_sum"),
        F.max("population").alias("population_max"),
        F.avg("population").cast("double").alias("population_avg"),
        F.avg("area").cast("double").alias("area_avg"),
    )


def top_regions(stats: DataFrame) -> DataFrame:
    """Rank regions by total population and by country count, ties by region name.

    The input has one row per listed region, so the unpartitioned window
    ranks a handful of rows.
    """
    by_pop = Window.orderBy(F.desc_nulls_first("total_population"), F.asc("region"))
    by_count = Window.orderBy(F.desc_nulls_first("total_countries"), F.asc("region"))
    return stats.select("region",
                        F.row_number().over(by_pop).cast("int").alias("rank_by_population"),
                        F.row_number().over(by_count).cast("int").alias("rank_by_countries"))


def changed_rows(history: DataFrame) -> DataFrame:
    """Rows updated after their first load (``version > 1``), newest update first."""
    return (history.where(F.col("version") > 1)
            .select("code_iso3", "name_common", "version", "first_loaded_at", "last_updated_at")
            .orderBy(F.desc("last_updated_at"), "code_iso3"))


def new_rows(history: DataFrame) -> DataFrame:
    """Rows loaded once (``version = 1``)."""
    return history.where(F.col("version") == 1)


def completeness_probe(history: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """For the listed codes (all when None): key attributes and whether the maps are present."""
    rows = history if codes is None else history.where(F.col("code_iso3").isin(*codes))
    return rows.select("code_iso3", "name_common", "population", "landlocked",
                       F.col("languages").isNotNull().alias("has_languages"),
                       F.col("currencies").isNotNull().alias("has_currencies")).orderBy("code_iso3")


def lookup_countries(history: DataFrame, by: str, value: str) -> DataFrame:
    """Countries by partial name, region, subregion or code; case is ignored."""
    v = F.lit(value.lower())
    cond = {
        "name": F.lower("name_common").contains(v),
        "region": F.lower("region") == v,
        "subregion": F.lower("subregion") == v,
        "code": (F.lower("code_iso2") == v) | (F.lower("code_iso3") == v),
    }[by]
    return history.where(cond).select("code_iso3", "name_common", "region")


def capital_lookup_keys(history: DataFrame) -> DataFrame:
    """Distinct (lower-cased, trimmed first capital, ISO2) request keys, ordered by capital."""
    capital = F.lower(trimmed(F.get(F.col("capital"), 0)))
    return (history.select(capital.alias("capital"), "code_iso2")
            .where(F.col("capital").isNotNull() & (F.col("capital") != "") & F.col("code_iso2").isNotNull())
            .distinct())


def language_country_counts(history: DataFrame) -> DataFrame:
    """Per language code and region as stored: how many countries list the language."""
    return (history.select(F.explode(F.map_keys("languages")).alias("language"), "region", "code_iso3")
            .groupBy("language", "region").agg(F.count(F.lit(1)).alias("countries")))


def staging_drift(staging: DataFrame, history: DataFrame, key: str = "code_iso3",
                  column: str = "population") -> DataFrame:
    """Staged keys whose value differs from the history; new keys and NULLs never appear."""
    s = staging.select(key, F.col("name_common").alias("staging_name"), F.col(column).alias("staging_population"))
    h = history.select(key, F.col("name_common").alias("history_name"), F.col(column).alias("history_population"))
    return (s.join(h, key, "inner")
            .where(F.col("staging_population").isNotNull() & F.col("history_population").isNotNull()
                   & (F.col("staging_population") != F.col("history_population")))
            .select(key, "staging_name", "history_name", "staging_population", "history_population",
                    F.lit("CHANGED").alias("status")))


def population_change_alerts(joined: DataFrame, threshold: float = 0.03) -> DataFrame:
    """Codes whose population moved by more than ``threshold`` (relative) since their previous run.

    ``joined`` holds one row per run and code with ``run_ts``. Each code has
    at most one row per run, so the window per code spans at most as many
    rows as there are runs.
    """
    w = Window.partitionBy("code_iso3").orderBy("run_ts", "execution_id")
    prev = joined.select("execution_id", "code_iso3", "run_ts", F.col("population").alias("new_population"),
                         F.lag("population").over(w).alias("old_population"),
                         F.lag("execution_id").over(w).alias("_prev_run"))
    change = (F.col("new_population") - F.col("old_population")).cast("double") / F.col("old_population")
    return (prev.where(F.col("_prev_run").isNotNull() & F.col("old_population").isNotNull()
                       & (F.col("old_population") != 0) & F.col("new_population").isNotNull())
            .withColumn("change", change)
            .where(F.abs("change") > threshold)
            .select("execution_id", "code_iso3", "old_population", "new_population", "change"))


def comparable(col_name: str, dtype: str) -> Column:
    """A value that compares by content: maps become their sorted entry lists."""
    if dtype.startswith("map<"):
        return F.array_sort(F.map_entries(F.col(col_name)))
    return F.col(col_name)


def scd2_history(joined: DataFrame, keys: Sequence[str], attributes: Sequence[str],
                 run_order: Sequence[str] = ("run_ts", "execution_id"), run_ts: str = "run_ts") -> DataFrame:
    """Validity intervals: a key's new version starts when its attributes change.

    NULL equals NULL and maps compare by content. ``valid_to`` is the next
    version's ``valid_from`` (NULL for the current version). The windows are
    per key over its batch rows, bounded by the number of runs.
    """
    types = dict(joined.dtypes)
    sig = F.struct(*[comparable(a, types[a]).alias(a) for a in attributes])
    w = Window.partitionBy(*keys).orderBy(*run_order)
    changes = (joined.withColumn("_sig", sig)
               .withColumn("_prev", F.lag("_sig").over(w))
               .where(F.col("_prev").isNull() | ~F.col("_sig").eqNullSafe(F.col("_prev"))))
    return (changes.select(*attributes, F.col(run_ts).alias("valid_from"))
            .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from")))
            .withColumn("is_current", F.col("valid_to").isNull())
            .select(*attributes, "valid_from", "valid_to", "is_current"))


def as_of(intervals: DataFrame, at) -> DataFrame:
    """The versions in force at ``at``: ``valid_from <= at < valid_to`` (open end when NULL)."""
    t = F.lit(at).cast("timestamp_ntz")
    return intervals.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
