"""Mix the sources of a corpus to target weights, with DataFrame functions only.

A source's documents are put into a random order by hash and cut into blocks
of about equal size. A source that must give more words than it has is read
again, three times at most; the last reading stops where the target is
reached. How many of its blocks each output shard gets is drawn down a binary
tree: at every node the blocks of all sources are split in half by a
multivariate hypergeometric draw, so each shard is a random sample of the mix
and the quotas still add up exactly. Documents find their shards by source and
block; they are never sorted to decide who is taken.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerline.session import stored

WORD = r"[^\x20\x09-\x0D]+"
MOST_READINGS = 3
#: Hashes are cut to this many bits, so that they can be scaled to block numbers without overflow.
ORDER_BITS = 40
#: So many neighbouring blocks are summed first when the place where a source stops is looked for.
BLOCK_RUN = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sources: DataFrame, weights: Sequence[int]) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total size by them. A target stops at ``MOST_READINGS`` times its
    source's size and the excess is shared again by weight. Filling sources in
    the order of size per weight finds the same level in one pass.
    """
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * float(MOST_READINGS)
    ranked = sources.withColumn("_weight", F.element_at(cycle, (turn % len(weights) + 1).cast("int"))).withColumn("_cap", cap)
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full_before) / weight_left
    levelled = ranked.withColumn("_level", level).withColumn("_full", F.col("_cap") <= F.col("_level") * F.col("_weight"))
    common = F.min(F.when(~F.col("_full"), F.struct(F.col("_cap") / F.col("_weight"), "_level"))).over(everything)["_level"]
    share = F.when(F.col("_full"), F.col("_cap")).otherwise(F.least("_cap", common * F.col("_weight")))
    return levelled.select("source", "source_size", share.alias("target"))


def _drawn(marked: Column, others: Column, draws: Column, chance: Column) -> Column:
    """A hypergeometric draw: how many of ``draws`` blocks are marked, by inverting the distribution at ``chance``.

    Probabilities follow from their ratios, first summed relative to the
    largest so far and then accumulated until ``chance`` is reached. Numbers over
    eight standard deviations and 40 from the mean are left out: together they are less likely than
    the finest chance that is drawn. So the work grows with the root of the number of blocks.
    """
    blocks = F.greatest(marked + others, F.lit(1)).cast("double")
    mean = draws * (marked / blocks)
    reach = 8 * F.sqrt(mean * (others / blocks) * (1 - draws / blocks)) + 40
    low = F.greatest(F.lit(0).cast("long"), draws - others, F.floor(mean - reach))
    high = F.least(marked, draws, F.ceil(mean + reach))
    steps = F.when(high > low, F.sequence(low + 1, high)).otherwise(F.array().cast("array<long>"))

    def ratio(k: Column) -> Column:
        return F.log(((marked - k + 1) * (draws - k + 1)).cast("double") / (k * (others - draws + k)))

    def add(state: Column, k: Column) -> Column:
        weight = state["weight"] + ratio(k)
        top = F.greatest(state["top"], weight)
        return F.struct(weight.alias("weight"), top.alias("top"),
                        (state["total"] * F.exp(state["top"] - top) + F.exp(weight - top)).alias("total"))

    zero, one = F.lit(0.0), F.lit(1.0)
    whole = F.aggregate(steps, F.struct(zero.alias("weight"), zero.alias("top"), one.alias("total")), add,
                        lambda s: s["top"] + F.log(s["total"]))

    def climb(state: Column, k: Column) -> Column:
        weight = state["weight"] + ratio(k)
        return F.struct(weight.alias("weight"), state["whole"].alias("whole"),
                        (state["below"] + F.exp(weight - state["whole"])).alias("below"),
                        F.when(state["below"] < chance, k).otherwise(state["drawn"]).alias("drawn"))

    start = F.struct(zero.alias("weight"), whole.alias("whole"), F.exp(-whole).alias("below"), low.alias("drawn"))
    return F.aggregate(steps, start, climb, lambda s: s["drawn"])


def _source_draw(seed: int, level: int) -> Callable[[Column, Column], Column]:
    """One step of a multivariate draw: what the next source gives to the left half, the other sources' blocks being left."""
    def draw(state: Column, entry: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), F.col("shard"), entry["at"]), F.lit(1 << 40)) / float(1 << 40)
        others = state["blocks"] - entry["quota"]
        taken = _drawn(entry["quota"], others, state["draws"], chance)
        return F.struct(others.alias("blocks"), (state["draws"] - taken).alias("draws"),
                        F.concat(state["taken"], F.array(taken)).alias("taken"))

    return draw


def split_quotas(quotas: DataFrame, levels: int, seed: int = 0) -> DataFrame:
    """Split one row of block quotas among ``2 ** levels`` shards.

    ``quotas`` has ``parts``, an array with an entry per source: ``at`` (its
    number), ``first`` (its first block) and ``quota``. Returns ``shard`` and its ``parts``, without
    those of no blocks. Shards differ by one block at most, and
    each source's blocks are dealt once each.
    """
    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), "parts")
    for level in range(levels):
        total = F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["quota"])
        first = F.struct(total.alias("blocks"), F.floor((total + F.col("shard") % 2) / 2).alias("draws"),
                         F.array().cast("array<long>").alias("taken"))
        halves = nodes.withColumn("_left", F.aggregate("parts", first, _source_draw(seed, level), lambda s: s["taken"]))
        left = F.zip_with("parts", "_left", lambda p, n: F.struct(p["at"].alias("at"), p["first"].alias("first"), n.alias("quota")))
        right = F.zip_with("parts", "_left", lambda p, n: F.struct(
            p["at"].alias("at"), (p["first"] + n).alias("first"), (p["quota"] - n).alias("quota")))
        sides = F.array(*[F.struct((F.col("shard") * 2 + side).alias("shard"), F.filter(parts, lambda p: p["quota"] > 0).alias("parts"))
                          for side, parts in enumerate((left, right))])
        # Each level is used several times by the next, so it is stored and not computed again.
        nodes = stored(halves.select(F.explode(sides).alias("_side")).select("_side.*"), "mix-quotas")
    return nodes


def _where_reached(parts: DataFrame, by: str) -> DataFrame:
    """The part of each source in which the running total of ``size`` reaches ``rest``, which becomes what the parts before it lack."""
    total = F.sum("size").over(Window.partitionBy("source").orderBy(by))
    return parts.withColumn("_total", total).where((F.col("_total") >= F.col("rest")) & (F.col("_total") - F.col("size") < F.col("rest"))).select(
        F.col("source").alias("_source"), F.col(by).alias(f"_{by}"), (F.col("rest") - F.col("_total") + F.col("size")).alias("_lacking"))


def plan_mix(docs: DataFrame, weights: Sequence[int], levels: int, blocks_per_shard: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The sources with their sizes, targets and last places taken, and the shards of each block: one per reading.

    ``docs`` has ``source``, ``size`` and ``place`` (the random order).
    """
    sizes = stored(target_sizes(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "mix-targets")
    total = F.sum("source_size").over(Window.partitionBy())
    wanted = F.col("source_size") / F.greatest(total, F.lit(1)) * float(blocks_per_shard << levels)
    readings = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).otherwise(F.lit(0))
    sources = sizes.select(
        "*", F.greatest(F.round(wanted), F.lit(1)).cast("long").alias("blocks"), readings.cast("long").alias("readings")
    ).withColumn("rest", F.col("target") - F.col("readings") * F.col("source_size"))

    # The block where the last reading stops, then the place within it.
    block = block_of(F.col("place"), F.col("blocks"))
    named = sources.select(F.col("source").alias("_from"), "blocks", "rest")
    blocked = docs.join(named, F.col("source").eqNullSafe(F.col("_from"))).select("source", "size", "place", "rest", "blocks", block.alias("block"))
    totals = F.sum("size").alias("size"), F.first("rest").alias("rest")
    run = F.floor(F.col("block") / BLOCK_RUN).alias("run")
    summed = stored(blocked.groupBy("source", "block").agg(*totals).select("*", run), "mix-block-sizes")
    last_run = _where_reached(summed.groupBy("source", "run").agg(*totals), "run")
    within_run = summed.join(last_run, F.col("source").eqNullSafe(F.col("_source")) & (F.col("run") == F.col("_run")))
    stops = stored(_where_reached(within_run.select("source", "block", "size", F.col("_lacking").alias("rest")), "block"), "mix-stops")
    inside = blocked.join(stops, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    within = Window.partitionBy("_source").orderBy("place")
    # A document is taken when at least half of it still fits, so a source ends within half a document of its target.
    last = (inside.withColumn("_reached", F.sum("size").over(within))
            .where(F.col("_reached") - F.col("size") / 2 <= F.col("_lacking"))
            .groupBy(F.col("_source").alias("_from")).agg(F.max("place").alias("_last")))
    ends = stops.join(last, F.col("_source").eqNullSafe(F.col("_from")), "left").select(
        "_source", "_block", F.coalesce("_last", F.lit(-1)).alias("_last"))
    edge = F.floor(F.col("_block") * float(1 << ORDER_BITS) / F.col("blocks")).cast("long") - 1
    known = sources.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        *sources.columns, F.coalesce(F.greatest("_last", edge), F.lit(-1).cast("long")).alias("last"),
        (F.col("readings") * F.col("blocks") + F.coalesce(F.col("_block") + 1, F.lit(0))).alias("quota"))
    known = stored(known.withColumn("at", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1), "mix-sources")

    part = F.struct("at", F.lit(0).cast("long").alias("first"), "quota")
    row = known.where("quota > 0").agg(F.array_sort(F.collect_list(part)).alias("parts"))  # an entry per source
    dealt = split_quotas(row, levels, seed).select("shard", F.explode("parts").alias("part"))
    numbers = F.sequence("part.first", F.col("part.first") + F.col("part.quota") - 1)
    dealt = dealt.select("shard", F.col("part.at").alias("at"), F.explode(numbers).alias("number")).join(known.select("at", "blocks"), "at")
    shards = dealt.groupBy(F.col("at").alias("_at"), (F.col("number") % F.col("blocks")).alias("_block")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("number", "shard"))), lambda x: x["shard"]).alias("dealt"))
    return known, stored(shards, "mix-blocks")


def block_of(place: Column, blocks: Column) -> Column:
    return F.floor(place * blocks.cast("double") / float(1 << ORDER_BITS)).cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), shard_words: int = 2_000_000, blocks_per_shard: int = 32,
                seed: int = 0, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say how often, and into which output shards, each document of ``docs`` is taken.

    Returns one row per row of ``docs``: ``row`` (all its columns), ``size``
    (words), ``source_size``, ``target`` and ``shards``, which has an entry for
    each time that the document is taken, three at most. The same input gives
    the same mix. Null sources are a source of their own, and null and empty
    texts have size 0. Rows with equal id and text are taken alike.
    There are as many shards, a power of two, as it takes for none to have many
    more than ``shard_words`` words; ``blocks_per_shard`` sets how finely the mix is dealt.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 64 - ORDER_BITS)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"), place.alias("place"))
    sizes = stored(rows.select("source", "size", "place"), "mix-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(1, total) / shard_words)))
    sources, blocks = plan_mix(sizes, weights, levels, blocks_per_shard, seed)
    taken = F.col("readings") + F.when(F.col("place") <= F.col("last"), 1).otherwise(0)
    placed = rows.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "row", "size", "source_size", "target", "at", block_of(F.col("place"), F.col("blocks")).alias("block"), taken.cast("int").alias("taken"))
    shards = F.when(F.col("taken") > 0, F.slice("dealt", F.lit(1), F.col("taken"))).otherwise(F.array().cast("array<long>"))
    return placed.join(blocks, (F.col("at") == F.col("_at")) & (F.col("block") == F.col("_block")), "left").select(
        "row", "size", "source_size", "target", shards.alias("shards"))


def mixed_documents(mix: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of a mix as often as they are taken, each shard in one partition and shuffled there."""
    copies = mix.select("row", F.posexplode("shards").alias("_copy", "_shard"))
    order = F.xxhash64(F.lit(seed), "_copy", "row")
    return (copies.withColumn("_order", order).repartition("_shard").sortWithinPartitions("_shard", "_order").select("row.*"))
