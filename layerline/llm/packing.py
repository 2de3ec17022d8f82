"""Pack tokenised documents into training sequences of a fixed length.

Documents become pieces of at most ``capacity`` tokens. Which lengths share a
sequence is decided on the histogram of piece lengths, which has at most
``capacity`` entries however many documents there are. Pieces above a third of
the capacity are matched greedily, at most two to a sequence; smaller ones go
to the tightest gap that holds them. Each piece then finds its place from its
rank among the pieces of its length, so placing them needs no global order.
"""

from __future__ import annotations

import functools
import json
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layerline.llm.staging import bounded
from layerline.session import stored

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_BUCKET = 5_000


def _symbol_bytes() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """An encoder for the byte-level BPE vocabulary in a ``tokenizers`` JSON file's content.

    Such a vocabulary numbers its tokens in merge order, so ids serve as merge ranks.
    Its added tokens are the encoder's special tokens.
    """
    model = json.loads(vocabulary)
    added = {t["content"]: t["id"] for t in model.get("added_tokens", ())}
    symbols = _symbol_bytes()
    ranks = {bytes(symbols[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


class TextEncoder:
    """Token ids of texts for a byte-level BPE vocabulary.

    The fast encoder gives up on runs of about a million spaces; the slower
    ``tokenizers`` library then takes the text.
    """

    def __init__(self, vocabulary: bytes):
        self.vocabulary = vocabulary
        self.fast = encoder(vocabulary)

    @functools.cached_property
    def patient(self) -> Tokenizer:
        return Tokenizer.from_str(self.vocabulary.decode())

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4")
        except ValueError:
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, "<u4")


def tokenize_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document in pieces of at most ``capacity``.

    ``vocabulary`` is the path of a byte-level BPE file that the driver can
    read. A document is its text's ids and ``end_id``; null text counts as
    empty. An added token of the vocabulary that stands in a text gets its own
    id. A document longer than ``capacity`` has a shorter first piece if need be
    and full ones after it. Returns ``id_col``, ``piece`` (from 0), ``start``
    (the document's ids before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit). Repeated rows give repeated pieces.
    """
    with open(vocabulary, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(shared.value).encode
        end = np.array([end_id], "<u4")
        for batch in bounded(batches, 4 << 20):
            source, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                tokens = np.concatenate([encode(text or ""), end])
                first = (len(tokens) - 1) % capacity + 1
                for i, stop in enumerate(range(first, len(tokens) + 1, capacity)):
                    at = max(0, stop - capacity) if i else 0
                    source.append(row)
                    piece.append(i)
                    start.append(at)
                    length.append(stop - at)
                    ids.append(tokens[at:stop].tobytes())
            yield pa.record_batch([batch.column(0).take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()),
                                   pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                                  names=[id_col, "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids binary")


class Slot(NamedTuple):
    """Pieces ``first`` to ``last`` of one length, ``each`` to a sequence from ``sequence`` on, beginning at ``offset``."""

    length: int
    first: int
    last: int
    sequence: int
    each: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Decide from the number of pieces of each length which ones share a sequence.

    Sequences with equal content are planned together, so the work depends on
    the number of lengths and not on the number of pieces.
    """
    left = {length: n for length, n in counts.items() if n}
    placed = dict.fromkeys(left, 0)
    slots: list[Slot] = []
    free: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences with that much room (first, how many)
    gaps: list[int] = []
    opened = 0

    def put(length: int, sequence: int, sequences: int, each: int, offset: int, items: int | None = None) -> None:
        items = sequences * each if items is None else items
        slots.append(Slot(length, placed[length], placed[length] + items - 1, sequence, each, offset))
        placed[length] += items
        left[length] -= items

    def release(gap: int, sequence: int, sequences: int) -> None:
        if gap and sequences:
            if gap not in free:
                free[gap] = []
                insort(gaps, gap)
            free[gap].append((sequence, sequences))

    large = sorted(length for length in left if length > capacity // 3)
    while large:
        longest = large[-1]
        if not left[longest]:
            large.pop()
            continue
        at = bisect_right(large, capacity - longest) - 1
        while at >= 0 and left[large[at]] < (2 if large[at] == longest else 1):
            if not left[large[at]]:
                large.pop(at)
            at -= 1
        partner = large[at] if at >= 0 else 0
        sequences = left[longest] // 2 if partner == longest else min(left[longest], left[partner]) if partner else left[longest]
        if partner == longest:
            put(longest, opened, sequences, 2, 0)
        else:
            put(longest, opened, sequences, 1, 0)
            if partner:
                put(partner, opened, sequences, 1, longest)
        release(capacity - longest - partner, opened, sequences)
        opened += sequences

    for length in sorted((x for x in left if x <= capacity // 3), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                sequences = -(-left[length] // (capacity // length))
                release(capacity, opened, sequences)
                opened += sequences
                continue
            gap = gaps[at]
            sequence, sequences = free[gap].pop()
            if not free[gap]:
                del free[gap], gaps[at]
            each = min(gap // length, left[length])
            filled = min(sequences, left[length] // each)
            put(length, sequence, filled, each, capacity - gap)
            release(gap - each * length, sequence, filled)
            release(gap, sequence + filled, sequences - filled)
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``id_col``, ``piece`` and ``length`` (1 to ``capacity``) and
    must be a stored table: it is read three times. Its other columns are
    kept. Offsets in a sequence run from 0 without gaps. Equal pieces are
    interchangeable; an empty table gives an empty one.
    """
    spark = pieces.sparkSession
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = plan_sequences(counts, capacity)
    # Both tables are bounded by the capacity, not by the data.
    plan = spark.createDataFrame(slots, "_length long, _first long, _last long, _sequence long, _each long, _at long")
    spread = spark.createDataFrame([(length, -(-n // RANK_BUCKET)) for length, n in counts.items()], "length long, _buckets long")
    keyed = pieces.join(F.broadcast(spread), "length").withColumn(
        "_bucket", F.pmod(F.xxhash64(id_col, "piece"), F.col("_buckets")))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
              .select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    order = Window.partitionBy("length", "_bucket").orderBy(id_col, "piece")
    ranked = (keyed.withColumn("_row", F.row_number().over(order)).join(starts, ["length", "_bucket"])
              .withColumn("_rank", F.col("_start") + F.col("_row") - 1))
    placed = ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length"))
                         & F.col("_rank").between(F.col("_first"), F.col("_last")))
    nth = F.col("_rank") - F.col("_first")
    return placed.select(*pieces.columns, (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
                         (F.col("_at") + nth % F.col("_each") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, **columns: str) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece with its token ids and its place."""
    pieces = stored(tokenize_pieces(docs, vocabulary, capacity, **columns), "pieces")
    return pack_pieces(pieces, capacity, columns.get("id_col", "doc_id"))
