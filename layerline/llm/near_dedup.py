"""Near-duplicate groups by word shingles, found with HyperMinHash sketches.

A sketch has a register for each of 160 hash functions: the number of leading
zeros of the smallest hash and the bits that follow them, 16 bits in all. Bands
of registers put documents into buckets; the registers then estimate the
similarity of candidates, corrected for chance collisions, and the full shingle
sets decide. Documents with equal sets are one from the start. In a bucket,
documents are first compared with a single pivot. Those still apart are told
apart by their differences from a common reference, so a large group of copies
never meets in all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerline.llm.staging import bounded
from layerline.session import stored
from layerline.operators.graph import connected_components

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Candidates go on to the exact check unless their estimate is this many standard errors too low.
STANDARD_ERRORS = 5
BLOCK = 1 << 20

_RANDOM = np.random.default_rng(11)
_BYTES = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _RANDOM.integers(1, 2**31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)
_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def _mixed(x: np.ndarray) -> np.ndarray:
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data`` (bytes, words parted by ASCII white space), and where each word begins."""
    is_word = _IS_WORD[data]
    begins = np.flatnonzero(is_word & ~np.append(False, is_word[:-1]))
    found = np.empty(len(begins), np.uint64)
    at = 0
    while at < len(begins):  # blocks of whole words, so that memory doesn't follow the longest text
        upto = max(at + 1, int(np.searchsorted(begins, begins[at] + BLOCK)))
        start, stop = begins[at], begins[upto] if upto < len(begins) else len(data)
        own = begins[at:upto] - start
        place = np.arange(stop - start) - np.repeat(own, np.diff(np.append(own, stop - start)))
        powers = np.full(int(place.max()) + 1, _BASE, np.uint64)
        powers[0] = 1
        values = _BYTES[data[start:stop]] * np.cumprod(powers)[place]
        values[~is_word[start:stop]] = 0
        found[at:upto] = _mixed(np.add.reduceat(values, own))
        at = upto
    return found, begins


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The distinct shingles of ``words`` words of each text, as sorted hashes.

    A-Z count as a-z. A text with fewer words has its whole sequence as one shingle.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    hashes, begins = word_hashes(np.frombuffer(b"\n".join(raw), np.uint8))
    ends = np.searchsorted(begins, np.cumsum([len(r) + 1 for r in raw]))
    joined = hashes[: max(0, len(hashes) - words + 1)].copy()
    for i in range(1, words):
        joined = joined * np.uint64(_BASE) + hashes[i:i + len(joined)]
    joined = _mixed(joined)
    sets, start = [], 0
    for end in ends.tolist():
        if end - start >= words:
            sets.append(np.unique(joined[start:end - words + 1]))
        else:
            few = np.frombuffer(xxhash.xxh3_64_digest(hashes[start:end].tobytes()), ">u8").astype(np.uint64)
            sets.append(few if end > start else few[:0])
        start = end
    return sets


def registers_of(shingles: np.ndarray) -> bytes:
    """The HyperMinHash registers of a non-empty set of hashes."""
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        np.minimum(least, (short[start:start + 1024, None] * _FACTORS).min(axis=0), out=least)
    fraction, bits = np.frexp(least.astype(np.float64))
    mantissa = np.where(least > 0, (fraction * 2 - 1) * 2**MANTISSA_BITS, 0)
    return ((32 - bits) * 2**MANTISSA_BITS + mantissa.astype(np.int64)).astype("<u2").tobytes()


def estimated_similarity(first: np.ndarray, second: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers (a row per set) of sets of ``n`` and ``m`` elements.

    Two different smallest hashes, exponentially distributed with rates n and
    m, fall into one register value with probability nm / (n + m)^2 / ln 4 /
    2^mantissa bits; that share of the unequal registers is taken off.
    """
    equal = (first == second).mean(axis=1)
    chance = n * m / (n + m) ** 2 / np.log(4) / 2**MANTISSA_BITS
    return np.maximum(0, (equal - chance) / (1 - chance))


def sketch_documents(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``registers``; the last two are null for empty sets."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, BLOCK):
            sets = shingle_sets(batch.column(1).to_pylist(), words)
            yield pa.record_batch([batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                                   pa.array([registers_of(s) if len(s) else None for s in sets], pa.binary())],
                                  names=["id", "n_shingles", "set_key", "registers"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(sketch, f"id {kind}, n_shingles long, set_key binary, registers binary")


def _verified(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough, as ``src`` and ``dst``."""
    least = percent / 100
    margin = STANDARD_ERRORS * (least * (1 - least) / REGISTERS) ** 0.5

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            n, m = (batch.column(i).to_numpy().astype(float) for i in (2, 3))
            first, second = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(-1, REGISTERS) for i in (4, 5))
            yield batch.select([0, 1]).filter(pa.array(estimated_similarity(first, second, n, m) >= least - margin))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, BLOCK):
            first, second = (shingle_sets(batch.column(i).to_pylist(), words) for i in (2, 3))
            shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(first, second, strict=True)]
            alike = [100 * s >= percent * (len(x) + len(y) - s) for s, x, y in zip(shared, first, second, strict=True)]
            yield batch.select([0, 1]).rename_columns(["src", "dst"]).filter(pa.array(alike, pa.bool_()))

    def sided(table: DataFrame, side: str) -> DataFrame:
        return table.select(*[F.col(c).alias(side if c == "id" else f"{c}_{side}") for c in table.columns])

    kind = pairs.schema["a"].dataType.simpleString()
    near = pairs.join(sided(sketches, "a"), "a").join(sided(sketches, "b"), "b").where(
        F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    near = near.select("a", "b", "n_a", "n_b", "registers_a", "registers_b").mapInArrow(estimate, f"a {kind}, b {kind}")
    full = near.join(sided(texts, "a"), "a").join(sided(texts, "b"), "b").select("a", "b", "text_a", "text_b")
    return stored(full.mapInArrow(compare, f"src {kind}, dst {kind}"), "near-links")


def differences(asked: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The shingles that only one of each set and its reference has.

    ``asked`` has ``id``, ``ref``, the ``component`` of the set and whether that
    is ``outside`` the component of ``ref``. A row returned has these, the sizes ``n``
    and ``m`` of the two sets, the number ``d`` of differences and one ``shingle`` of them; a null ``shingle``
    says that the set is similar to its reference after all, and is no longer outside.
    """
    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, BLOCK):
            refs = dict(zip(batch.column(1).to_pylist(), batch.column(5).to_pylist(), strict=True))
            refs = dict(zip(refs, shingle_sets(list(refs.values()), words), strict=True))
            sets, others = shingle_sets(batch.column(4).to_pylist(), words), [refs[r] for r in batch.column(1).to_pylist()]
            apart = [np.setxor1d(x, y, True) for x, y in zip(sets, others, strict=True)]
            n, m, d = (np.array([len(x) for x in kind], np.int64) for kind in (sets, others, apart))
            outside = np.array(batch.column(3).to_pylist(), bool)
            alike = outside & (d * (100 + percent) <= (n + m) * (100 - percent))
            linked = np.flatnonzero(alike)
            at = np.concatenate([linked, np.repeat(np.arange(len(sets)), d)])
            shingles = pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(np.concatenate(apart).view(np.int64))])
            yield pa.record_batch([*batch.select([0, 1, 2]).take(pa.array(at)).columns, *(pa.array(c[at]) for c in (outside & ~alike, n, m, d)), shingles],
                                  names=["id", "ref", "component", "outside", "n", "m", "d", "shingle"])

    kind = asked.schema["id"].dataType.simpleString()
    whole = asked.join(texts.select("id", "text"), "id").join(texts.select(F.col("id").alias("ref"), F.col("text").alias("ref_text")), "ref")
    return whole.select("id", "ref", "component", "outside", "text", "ref_text").mapInArrow(
        differ, f"id {kind}, ref {kind}, component {kind}, outside boolean, n long, m long, d long, shingle long")


def pairs_left(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of sets in different components that can be similar, by their ``differences`` from one reference.

    Sets of n and m shingles are similar if they differ in at most c (n + m)
    shingles, c = (100 - percent) / (100 + percent). A set outside differs from
    the reference in more, so it is similar only to sets that share some of its
    differences. With all differences in one order, two sets with s in common
    share one among their first d - s + 1, and enough must follow it in both.
    Differences that one component has alone come first, then the rarest.
    """
    c = (100 - percent) / (100 + percent)
    crossing = apart.groupBy("ref", "shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                   F.max("outside").alias("some"), F.count("*").alias("holders")).where("low < high and some")
    rarest = Window.partitionBy("ref", "id").orderBy(F.desc("holders"), "shingle")
    placed = apart.join(crossing.select("ref", "shingle", "holders"), ["ref", "shingle"]).withColumn("later", F.row_number().over(rarest) - 1)
    # The least that a set has in common with a similar one: if one of the two is outside, and if this one is.
    either = F.floor((F.col("d") + c * (F.col("m") - F.col("n"))) / 2 - 1e-9) + 1
    own = F.greatest(F.lit(1), F.ceil(F.col("d") - c * (1 + 100 / percent) * F.col("n") - 1e-9))
    placed = stored(placed.withColumn("either", either).withColumn("own", own).where(
        F.col("later") + 1 >= F.when(F.col("outside"), F.col("own")).otherwise(F.col("either"))), "near-crossing")
    outer, inner = placed.where("outside"), placed.where("not outside")
    strict = outer.where("later + 1 >= greatest(own, either)")

    def meet(some: DataFrame, others: DataFrame) -> DataFrame:
        first, second = (t.select("ref", "shingle", *[F.col(x).alias(f"{x}_{side}") for x in ("id", "component", "n", "d", "later")])
                         for t, side in ((some, "a"), (others, "b")))
        differ = F.col("d_a") + F.col("d_b") - 2 * (1 + F.least("later_a", "later_b"))
        return first.join(second, ["ref", "shingle"]).where(
            (F.col("component_a") != F.col("component_b")) & (differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)))

    both = meet(outer, inner).unionByName(meet(strict, strict).where("id_a < id_b"))
    return both.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def link_sets(sketches: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Components of similar sets: ``node`` and ``component`` for every set that shares a bucket with another.

    ``sketches`` has one row per set (``id``, ``n``, ``registers``) and ``docs`` the ``id`` and ``text`` of at least those.
    A set's ``company`` is the number of sets in its buckets. The original of many edited copies has the most, and is
    similar to most of them, so each bucket is first compared with its member of most company.
    """
    width = ROWS * 2
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda band: F.xxhash64(band, F.substring(F.col("registers"), band * width + 1, F.lit(width))))
    bands = sketches.select("id", F.explode(keys).alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(bands.join(shared, "bucket"), "near-buckets")
    sketches = stored(sketches.join(members.groupBy("id").agg(F.sum("size").alias("company")), "id"), "near-sketches")
    texts = stored(docs.join(sketches.select("id"), "id", "left_semi").dropDuplicates(["id"]), "near-texts")
    nodes, sizes = sketches.select(F.col("id").alias("node")), sketches.select("id", "n", "registers")

    central = F.max(F.struct("company", "id"))["id"]
    pivots = members.join(sketches.select("id", "company"), "id").groupBy("bucket").agg(central.alias("pivot"))
    pairs = members.join(pivots, "bucket").where("id != pivot").select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
    links = _verified(pairs.distinct(), sizes, texts, words, percent)
    labels = connected_components(nodes, links)

    # What is still apart in a bucket is told apart by its differences from one reference, a set of the largest component there.
    # References are shared by sets of about one size in a component, so that few are needed and none is much longer than its sets.
    kin = ["component", "scale"]
    placed = stored(sketches.join(labels.withColumnRenamed("node", "id"), "id").select(
        "id", "company", "component", F.floor(F.log2("n")).alias("scale")), "near-placed")
    groups = members.where("size > 2").join(placed, "id")  # two alone have been compared
    largest = groups.groupBy("bucket", *kin).agg(F.count("*").alias("sets")).groupBy("bucket").agg(
        F.max(F.struct("sets", *kin)).alias("most"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    refs = placed.groupBy(*kin).agg(central.alias("ref")).withColumnRenamed("component", "home")
    largest = largest.select("bucket", F.col("most.component").alias("home"), F.col("most.scale").alias("scale")).join(refs, ["home", "scale"])
    asked = groups.select("bucket", "id", "component").join(largest.select("bucket", "ref", "home"), "bucket").select(
        "id", "ref", "component", (F.col("component") != F.col("home")).alias("outside")).distinct()
    apart = stored(differences(asked, texts, words, percent), "near-differences")
    found = _verified(pairs_left(apart.where("shingle is not null"), percent), sizes, texts, words, percent)
    direct = apart.where("shingle is null").select(F.col("id").alias("src"), F.col("ref").alias("dst"))
    further = found.unionByName(direct)
    return labels if further.isEmpty() else connected_components(nodes, links.unionByName(further))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of at least ``percent`` / 100.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to, its own included) and
    ``kept`` (true for the document that this id names). Texts without words
    are linked with nothing, nor are rows with a null id, which are kept.
    Repeated rows with one id count as one document.
    """
    sketches = stored(sketch_documents(docs, words, id_col, text_col), "near-sketched")
    linkable = sketches.where("n_shingles > 0 and id is not null")
    equal = linkable.groupBy("set_key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("set_key", "first")
    classed = linkable.select("id", "set_key").join(equal, "set_key").select("id", "first").distinct()
    classed = stored(classed, "near-equal")
    sets = linkable.join(classed.where("id != first"), "id", "left_anti").select("id", F.col("n_shingles").alias("n"), "registers")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels = link_sets(sets.dropDuplicates(["id"]), rows, words, percent)
    first = sketches.select("id", "n_shingles").join(classed, "id", "left").withColumn("node", F.coalesce("first", "id"))
    component = F.coalesce("component", "node")
    return first.join(labels, "node", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
