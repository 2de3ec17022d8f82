"""Load patterns as set-based DataFrame operators.

Every pattern is generic over key and attribute columns:

- ``upsert_versioned``: one batch into a versioned history. A new key gets
  version 1; an existing key has every attribute overwritten (NULL
  included), keeps ``first_loaded_at``, and its version rises by one even
  when nothing changed. Keys absent from the batch stay; nothing is deleted.
- ``replay_versioned``: the result of applying many ordered batches with
  ``upsert_versioned``, computed in one aggregation instead of a loop.
- ``append_new``: inserts only keys not yet stored; the stored row always
  wins, and within a batch the first row in a given order wins.
- ``upsert_overwrite``: a matching key has all other columns replaced.
- ``consolidate_latest``: audited consolidation of staging extracts; per key
  the latest extract wins, ``created_at`` is the earliest extract.

"Pick one row per key" is always an aggregation of an ordered struct
(``max_by``/``min_by``/``max``), never a window: aggregates combine partial
results on the map side, so a key holding a large share of all rows is
reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quoted(names: Sequence[str]) -> str:
    return ", ".join(f"`{n}`" for n in names)


def _struct(cols: Sequence[str | Column]) -> Column:
    if all(isinstance(c, str) for c in cols):
        return F.expr(f"struct({_quoted(cols)})")
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], last: bool = True) -> DataFrame:
    """One row per key: the one with the greatest (``last``) or least ``order``.

    ``order`` must break every tie that matters; the remaining columns are
    taken whole from the chosen row.
    """
    values = [c for c in df.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    return (df.groupBy(*keys)
            .agg(pick(_struct(values), _struct(order)).alias("_row"))
            .select(*keys, "_row.*"))


def one_row_per_key(df: DataFrame, keys: Sequence[str], last_by: Sequence[str | Column] = ()) -> DataFrame:
    """``df`` if no key repeats; with ``last_by``, the last row of each key in that order.

    Without an order, a repeated key fails the job and is named, as either of its
    rows could be the right one.
    """
    if last_by:
        return keep_one(df, keys, last_by)
    values = [c for c in df.columns if c not in keys]
    named = F.concat(F.lit(f"Repeated key without an order for its rows ({', '.join(keys)}): "), F.to_json(_struct(keys)))
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.any_value(_struct(values)).alias("_row"))
            .select(*keys, F.when(F.col("_n") == 1, F.col("_row")).otherwise(F.raise_error(named)).alias("_row")).select(*keys, "_row.*"))


def replay_versioned(batches: DataFrame, keys: Sequence[str], attributes: Sequence[str],
                     run_order: Sequence[str], run_ts: str = "run_ts") -> DataFrame:
    """The versioned history after applying every batch in ``run_order``, from empty.

    ``batches`` holds at most one row per key and run. Because each upsert
    overwrites all attributes and adds one to the version, the final row of
    a key is its last batch row, its version the number of batches holding
    it, and its two timestamps the first and last of their ``run_ts``.
    """
    return (batches.groupBy(*keys)
            .agg(F.max_by(_struct(attributes), _struct(run_order)).alias("_row"),
                 F.min(run_ts).alias("first_loaded_at"),
                 F.max(run_ts).alias("last_updated_at"),
                 F.count(F.lit(1)).cast("int").alias("version"))
            .select(*keys, "_row.*", "first_loaded_at", "last_updated_at", "version"))


def upsert_versioned(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                     attributes: Sequence[str], run_ts, last_by: Sequence[str | Column] = ()) -> DataFrame:
    """Apply one batch to a versioned history.

    A batch that repeats a key is refused unless ``last_by`` says which of its rows is last.
    ``target`` may be None for an empty history. The new history comes from
    one full outer join: the batch side decides every attribute when the key
    is present in the batch, even where its value is NULL.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz") if not isinstance(run_ts, Column) else run_ts
    src = one_row_per_key(source, keys, last_by).select(*keys, *attributes).withColumn("_in_batch", F.lit(True))
    if target is None:
        return src.select(*keys, *attributes, ts.alias("first_loaded_at"), ts.alias("last_updated_at"),
                          F.lit(1).alias("version"))
    tgt = target.select(*keys, *[F.col(a).alias(f"_old_{a}") for a in attributes],
                        "first_loaded_at", "last_updated_at", "version")
    joined = tgt.join(src, list(keys), "full_outer")
    present = F.coalesce(F.col("_in_batch"), F.lit(False))
    existed = F.col("version").isNotNull()
    return joined.select(
        *keys,
        *[F.when(present, F.col(a)).otherwise(F.col(f"_old_{a}")).alias(a) for a in attributes],
        F.when(existed, F.col("first_loaded_at")).otherwise(ts).alias("first_loaded_at"),
        F.when(present, ts).otherwise(F.col("last_updated_at")).alias("last_updated_at"),
        F.when(present, F.coalesce(F.col("version"), F.lit(0)) + 1).otherwise(F.col("version"))
        .cast("int").alias("version"),
    )


def merge_versioned(target: DataFrame | None, delta: DataFrame, keys: Sequence[str],
                    attributes: Sequence[str]) -> DataFrame:
    """A versioned history combined with ``replay_versioned`` of other batches, earlier or later ones.

    A key in both takes its attributes from the side updated last, the
    earliest first time, the latest update time and the sum of the versions,
    so the order in which batches arrive doesn't matter.
    """
    if target is None:
        return delta.select(*keys, *attributes, "first_loaded_at", "last_updated_at", "version")
    old = target.select(*keys, *[F.col(a).alias(f"_old_{a}") for a in attributes],
                        F.col("first_loaded_at").alias("_old_first"), F.col("last_updated_at").alias("_old_last"),
                        F.col("version").alias("_old_version"))
    new = delta.withColumn("_in_delta", F.lit(True))
    both = old.join(new, list(keys), "full_outer")
    newer = F.col("_in_delta").isNotNull() & F.coalesce(F.col("last_updated_at") >= F.col("_old_last"), F.lit(True))
    return both.select(
        *keys,
        *[F.when(newer, F.col(a)).otherwise(F.col(f"_old_{a}")).alias(a) for a in attributes],
        F.least("_old_first", "first_loaded_at").alias("first_loaded_at"),
        F.greatest("_old_last", "last_updated_at").alias("last_updated_at"),
        (F.coalesce(F.col("_old_version"), F.lit(0)) + F.coalesce(F.col("version"), F.lit(0))).cast("int")
        .alias("version"),
    )


def merge_counts(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inserted, updated and total rows of applying ``source`` to ``target``: one row."""
    src = source.select(*keys).distinct().withColumn("_s", F.lit(True))
    if target is None:
        return src.agg(F.count(F.lit(1)).alias("inserted")).select(
            "inserted", F.lit(0).cast("bigint").alias("updated"), F.col("inserted").alias("total"))
    tgt = target.select(*keys).withColumn("_t", F.lit(True))
    both = tgt.join(src, list(keys), "full_outer")
    return both.agg(
        F.count_if(F.col("_s") & F.col("_t").isNull()).alias("inserted"),
        F.count_if(F.col("_s") & F.col("_t")).alias("updated"),
        F.count(F.lit(1)).alias("total"),
    )


def append_new(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
               order: Sequence[str | Column]) -> DataFrame:
    """The rows of ``source`` to append: the first row per key, for keys not yet stored."""
    first = keep_one(source, keys, order, last=False)
    if target is None:
        return first
    return first.join(target.select(*keys), list(keys), "left_anti")


def append_counts(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Staged, inserted and duplicate rows of an append (staged = inserted + duplicates): one row."""
    per_key = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    if target is None:
        per_key = per_key.withColumn("_stored", F.lit(False))
    else:
        stored = target.select(*keys).distinct().withColumn("_stored", F.lit(True))
        per_key = per_key.join(stored, list(keys), "left")
    return (per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("staged"),
                        F.count_if(~F.coalesce(F.col("_stored"), F.lit(False))).alias("inserted"))
            .withColumn("duplicates", F.col("staged") - F.col("inserted")))


def upsert_overwrite(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                     order: Sequence[str | Column]) -> DataFrame:
    """Corrections: a key present in ``source`` takes the latest source row in ``order``."""
    latest = keep_one(source, keys, order, last=True)
    if target is None:
        return latest
    kept = target.join(latest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(latest.select(*target.columns))


def consolidate_latest(staged: DataFrame, keys: Sequence[str], attributes: Sequence[str],
                       tie_break: Sequence[str | Column] = (), time_col: str = "extracted_at",
                       run_col: str = "execution_id", created_col: str | None = None) -> DataFrame:
    """Audited consolidation: one row per key, the latest extract winning.

    Among rows of the same ``time_col`` the greatest ``tie_break`` wins, then
    the greatest attributes, so the result never depends on row order. NULL
    sorts lowest, so a non-NULL tie-break value beats a NULL one.
    ``created_at`` is the key's earliest extract, ``updated_at`` and
    ``source_execution_id`` those of the winner. Exact repeats change
    nothing, and consolidating a consolidation with new extracts equals
    consolidating everything at once (pass the stored ``created_at`` as
    ``created_col`` so it survives the merge).
    """
    created = F.col(created_col or time_col)
    order = [F.col(time_col)] + [F.col(c) if isinstance(c, str) else c for c in tie_break]
    winner = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                            *[F.col(a) for a in attributes], F.col(run_col).alias("_run")))
    return (staged.groupBy(*keys)
            .agg(winner.alias("_w"), F.min(created).alias("created_at"))
            .select(*keys, *[F.col("_w")[a].alias(a) for a in attributes], "created_at",
                    F.col("_w")["_o0"].alias("updated_at"), F.col("_w")["_run"].alias("source_execution_id")))


def first_run_counts(rows: DataFrame, keys: Sequence[str], run_cols: Sequence[str]) -> DataFrame:
    """Per run: distinct keys staged and keys seen for the first time, runs taken in ``run_cols`` order.

    Returns ``run_cols`` plus ``staged_keys`` and ``inserted``.
    """
    key_runs = rows.select(*keys, *run_cols).distinct()
    staged = key_runs.groupBy(*run_cols).agg(F.count(F.lit(1)).alias("staged_keys"))
    first = (key_runs.groupBy(*keys).agg(F.min(_struct(run_cols)).alias("_r"))
             .groupBy(*[F.col("_r")[c].alias(c) for c in run_cols]).agg(F.count(F.lit(1)).alias("inserted")))
    return (staged.join(first, list(run_cols), "left")
            .select(*run_cols, "staged_keys", F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted")))
