"""Ordered-sequence operators that stay balanced when one entity holds many rows.

A per-entity window (``partitionBy(meter)``) sends all of an entity's rows to
one task; a district meter with sub-minute readings would then make one
straggler. These operators split each entity's timeline into time buckets
(a day by default): the window runs per (entity, bucket), and the value
carried across a bucket boundary comes from a per-bucket summary, which has
only one row per entity and bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_bucket(ts: Column) -> Column:
    return F.to_date(ts)


def with_previous(df: DataFrame, entity: Sequence[str], ts: str, carry: Sequence[str],
                  bucket: Callable[[Column], Column] = day_bucket, prefix: str = "previous_") -> DataFrame:
    """Add the previous row's ``ts`` and ``carry`` columns within each entity, ordered by ``ts``.

    ``ts`` must be unique within an entity. New columns are
    ``<prefix><ts>`` and ``<prefix><c>``; they are NULL on an entity's first row.
    """
    b = df.withColumn("_bucket", bucket(F.col(ts)))
    row = F.struct(*[F.col(c) for c in (ts, *carry)])
    inner = b.withColumn("_prev", F.lag(row).over(Window.partitionBy(*entity, "_bucket").orderBy(ts)))
    last = b.groupBy(*entity, "_bucket").agg(F.max(row).alias("_last"))
    carried = last.select(*entity, "_bucket",
                          F.lag("_last").over(Window.partitionBy(*entity).orderBy("_bucket")).alias("_before"))
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    return (inner.join(carried, [*entity, "_bucket"], "left")
            .select(*df.columns, *[prev[c].alias(prefix + c) for c in (ts, *carry)]))


def asof_latest(left: DataFrame, right: DataFrame, entity: Sequence[str], left_ts: str, right_ts: str,
                right_cols: Sequence[str], bucket: Callable[[Column], Column] = day_bucket) -> DataFrame:
    """For each left row, the right row of the same entity with the greatest ``right_ts <= left_ts``.

    Adds ``right_ts`` and ``right_cols`` (NULL when no such row) to ``left``.
    Column names of the two sides must not clash apart from ``entity``.
    """
    beside = _with_neighbours(left, right, entity, left_ts, right_ts, right_cols, bucket)
    return beside.select(*[F.col("_l")[c].alias(c) for c in left.columns],
                         *[F.col("_at_or_before")[c].alias(c) for c in (right_ts, *right_cols)])


def asof_nearest(left: DataFrame, right: DataFrame, entity: Sequence[str], left_ts: str, right_ts: str,
                 right_cols: Sequence[str], bucket: Callable[[Column], Column] = day_bucket) -> DataFrame:
    """For each left row, the right row of the same entity closest in time, before or after; the earlier one on a tie.

    Adds ``right_ts`` and ``right_cols`` to ``left``, NULL when the entity has no
    right row. Left rows without entity or time keep NULLs there and aren't moved
    to find them. ``right`` must have one row per entity and time.
    """
    complete = F.lit(True)
    for c in (*entity, left_ts):
        complete = complete & F.col(c).isNotNull()
    beside = _with_neighbours(left.where(complete), right, entity, left_ts, right_ts, right_cols, bucket)
    earlier, later, at = F.col("_at_or_before"), F.col("_after"), F.col("_l")[left_ts]
    nearest = F.when(later.isNull() | (at - earlier[right_ts] <= later[right_ts] - at), earlier).otherwise(later)
    found = beside.select(*[F.col("_l")[c].alias(c) for c in left.columns], *[nearest[c].alias(c) for c in (right_ts, *right_cols)])
    return found.unionByName(left.where(~complete), allowMissingColumns=True)


def _with_neighbours(left: DataFrame, right: DataFrame, entity: Sequence[str], left_ts: str, right_ts: str,
                     right_cols: Sequence[str], bucket: Callable[[Column], Column]) -> DataFrame:
    """Each left row as ``_l`` with its last right row at or before it and its first one after it.

    Left rows are merged with the right rows of their own bucket in one
    ordered window; the rows beyond the bucket come from a per-bucket summary of
    all right rows, which is a partial aggregation.
    """
    match_type = F.struct(*[F.col(c) for c in (right_ts, *right_cols)])
    lb = left.withColumn("_bucket", bucket(F.col(left_ts)))
    rb = right.select(*entity, right_ts, *right_cols).withColumn("_bucket", bucket(F.col(right_ts)))
    buckets = lb.select(*entity, "_bucket").distinct()
    r_same = rb.join(buckets, [*entity, "_bucket"], "left_semi")
    r_rows = r_same.select(*entity, "_bucket", F.col(right_ts).alias("_t"), F.lit(0).alias("_side"),
                           match_type.alias("_r"))
    l_rows = lb.select(*entity, "_bucket", F.col(left_ts).alias("_t"), F.lit(1).alias("_side"),
                       F.struct(*[F.col(c) for c in left.columns]).alias("_l"))
    r_type = r_rows.schema["_r"].dataType
    l_rows = l_rows.withColumn("_r", F.lit(None).cast(r_type))
    r_rows = r_rows.withColumn("_l", F.lit(None).cast(l_rows.schema["_l"].dataType))
    w = Window.partitionBy(*entity, "_bucket").orderBy("_t", "_side")
    up_to, beyond = w.rowsBetween(Window.unboundedPreceding, Window.currentRow), w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    within = l_rows.unionByName(r_rows).select(
        "*", F.last("_r", ignorenulls=True).over(up_to).alias("_m"), F.first("_r", ignorenulls=True).over(beyond).alias("_n")) \
        .where(F.col("_side") == 1)
    none = F.lit(None).cast(r_type)
    summary = (rb.groupBy(*entity, "_bucket").agg(F.max(match_type).alias("_rl"), F.min(match_type).alias("_rf"))
               .unionByName(buckets.withColumn("_rl", none).withColumn("_rf", none))
               .groupBy(*entity, "_bucket").agg(F.max("_rl").alias("_rl"), F.min("_rf").alias("_rf")))
    days = Window.partitionBy(*entity).orderBy("_bucket")
    around = summary.select(
        *entity, "_bucket",
        F.last("_rl", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.first("_rf", ignorenulls=True).over(days.rowsBetween(1, Window.unboundedFollowing)).alias("_beyond"))
    return within.join(around, [*entity, "_bucket"], "left").select(
        "_l", F.coalesce("_m", "_before").alias("_at_or_before"), F.coalesce("_n", "_beyond").alias("_after"))
