"""Ranked lexical search over a grid of terms and documents.

A block of documents becomes a quadtree over the grid (term, document). A cell
exists only where a term of its rows occurs in a document of its columns, and
holds the greatest impact below it, so the tree is small and gives upper bounds
for whole ranges of documents. To search, the paths of all of an item's terms go
down together: the range of documents with the highest sum of bounds is halved
first, and ranges that can't reach the best documents found are left alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerline.llm.blocks import answers
from layerline.llm.staging import bounded
from layerline.session import stored

#: Items are sent to the tasks in chunks of about this many letters.
CHUNK_LETTERS = 4_000_000
BLOCK_POSTINGS = 4_000_000
RANGES_AT_ONCE = 128
#: Letters and digits of ASCII in lower case and all bytes of other letters; anything else parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, with repeats."""
    return text.translate(TERM_BYTES).split() if text else []


class Best(NamedTuple):
    """The best documents so far, best first: higher scores, then smaller ids."""

    ids: np.ndarray
    scores: np.ndarray

    def merged(self, ids: np.ndarray, scores: np.ndarray, k: int) -> Best:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:k]
        return Best(ids[order], scores[order])


NONE = Best(np.zeros(0, np.int64), np.zeros(0, np.int64))


class ImpactGrid:
    """The quadtree of a block: ``term``, ``column`` (place in the ascending ``ids``) and ``impact`` of every occurrence.

    Nodes are numbered level by level. A node keeps four bits that tell which
    quarters exist, the number of its first child and the greatest impact below it.
    """

    def __init__(self, ids: np.ndarray, term: np.ndarray, column: np.ndarray, impact: np.ndarray):
        self.ids = ids
        self.height = max(1, int(max(term.max(), column.max())).bit_length())
        cells = reduce(np.bitwise_or, [(term >> b & 1) << 2 * b + 1 | (column >> b & 1) << 2 * b for b in range(self.height)])
        order = np.argsort(cells)
        cells, greatest = cells[order], impact[order]
        quarters, highest = [np.zeros(len(cells), np.uint8)], [greatest]
        for _ in range(self.height):
            starts = np.flatnonzero(np.append(True, cells[1:] >> 2 != cells[:-1] >> 2))
            quarters.append(np.bitwise_or.reduceat((1 << (cells & 3)).astype(np.uint8), starts))
            highest.append(np.maximum.reduceat(highest[-1], starts))
            cells = cells[starts] >> 2
        # The last node stands for cells that don't exist.
        self.quarters = np.concatenate([*quarters[::-1], np.zeros(1, np.uint8)])
        self.highest = np.concatenate([*highest[::-1], np.zeros(1, np.int64)])
        children = np.bitwise_count(self.quarters).astype(np.int64)
        self.first = 1 + np.cumsum(children) - children

    def search(self, wanted: np.ndarray, weights: np.ndarray, k: int, best: Best = NONE) -> Best:
        """``best`` with the documents of this block whose weighted impacts of the terms ``wanted`` sum highest."""
        ranges = np.zeros((1, 2), np.int64)  # level and number of each range of documents
        nodes = np.zeros((1, len(wanted)), np.int64)
        bounds = self.highest[nodes] @ weights
        while len(bounds):
            if len(best.ids) == k:
                start = ranges[:, 1] << self.height - ranges[:, 0]
                last_id, last_score = best.ids[-1], best.scores[-1]
                able = (bounds > last_score) | (bounds == last_score) & (self.ids[start] < last_id)
                ranges, nodes, bounds = ranges[able], nodes[able], bounds[able]
            if len(bounds) > RANGES_AT_ONCE:
                order = np.argpartition(-bounds, RANGES_AT_ONCE)
                now, later = order[:RANGES_AT_ONCE], order[RANGES_AT_ONCE:]
            else:
                now, later = np.arange(len(bounds)), np.zeros(0, np.int64)
            upper = wanted >> (self.height - 1 - ranges[now, :1]) & 1
            half_ranges, half_nodes = [ranges[later]], [nodes[later]]
            for half in (0, 1):
                quarter = 2 * upper + half
                present = self.quarters[nodes[now]]
                child = self.first[nodes[now]] + np.bitwise_count(present & ((1 << quarter) - 1).astype(np.uint8))
                half_nodes.append(np.where(present >> quarter & 1, child, len(self.first) - 1))
                half_ranges.append(ranges[now] * (1, 2) + (1, half))
            ranges, nodes = np.concatenate(half_ranges), np.concatenate(half_nodes)
            bounds = np.concatenate([bounds[later], self.highest[np.concatenate(half_nodes[1:])] @ weights])
            single = (ranges[:, 0] == self.height) & (bounds > 0)
            if single.any():
                best = best.merged(self.ids[ranges[single, 1]], bounds[single], k)
            more = (ranges[:, 0] < self.height) & (bounds > 0)
            ranges, nodes, bounds = ranges[more], nodes[more], bounds[more]
        return best


class Question(NamedTuple):
    """Items with the numbers of their terms and these terms' weights, and what the impacts depend on."""

    numbers: dict[bytes, int]
    items: list[tuple[int, np.ndarray, np.ndarray]]
    documents: int
    words: int


def _count(docs: DataFrame, wanted: frozenset[bytes]) -> tuple[dict[bytes, int], int, int]:
    """How many documents hold each wanted term; how many have any term; all their terms with repeats."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, holding, documents, words = shared.value, dict.fromkeys(shared.value, 0), 0, 0
        for batch in bounded(batches):
            for text in pc.cast(batch.column(1), pa.binary()).to_pylist():
                found = terms(text)
                documents += bool(found)
                words += len(found)
                for term in known.intersection(found):
                    holding[term] += 1
        held = [(t, n, 0, 0) for t, n in holding.items() if n] + [(None, 0, documents, words)]
        yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*held), (pa.binary(), *[pa.int64()] * 3))],
                              names=["term", "holding", "documents", "words"])

    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("holding", "documents", "words")]
    rows = docs.mapInArrow(count, "term binary, holding long, documents long, words long").groupBy("term").agg(*sums).collect()
    documents, words = next(((r[2], r[3]) for r in rows if r[0] is None), (0, 0))
    return {bytes(r[0]): r[1] for r in rows if r[0] is not None}, documents, words


def _ask(docs: DataFrame, question: Question, k: int) -> DataFrame:
    """The best documents of every task for every item."""
    shared = docs.sparkSession.sparkContext.broadcast(question)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, items, documents, words = shared.value
        best = [NONE] * len(items)
        held: list[tuple[int, np.ndarray, np.ndarray]] = []
        postings = 0

        def look() -> None:
            held.sort(key=lambda entry: entry[0])
            sizes = [len(entry[1]) for entry in held]
            grid = ImpactGrid(np.array([entry[0] for entry in held]), np.concatenate([entry[1] for entry in held]),
                              np.repeat(np.arange(len(held)), sizes), np.concatenate([entry[2] for entry in held]))
            for i, (_, wanted, weights) in enumerate(items):
                best[i] = grid.search(wanted, weights, k, best[i])

        for batch in bounded(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), pc.cast(batch.column(1), pa.binary()).to_pylist(), strict=True):
                found = terms(text)
                term, times = np.unique([n for n in map(numbers.get, found) if n is not None], return_counts=True)
                if len(term):
                    length = 100 - 90 + 90 * len(found) * documents // words
                    held.append((doc_id, term.astype(np.int64), 1_000_000_000 * times // (1000 * times + 8 * length)))
                    postings += len(term)
                if postings >= BLOCK_POSTINGS:
                    look()
                    held, postings = [], 0
        if held:
            look()
        rows = [(item[0], *pair) for item, found in zip(items, best, strict=True) for pair in zip(found.ids.tolist(), found.scores.tolist())]
        yield answers(rows, ["item_id", "doc_id", "score"])

    return docs.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for the terms of every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of all letters beyond ASCII, A-Z
    in lower case. A rare term weighs more; repeats in a document add less and less,
    and less in a long one. Scores are whole numbers, so they don't depend on the
    order of addition. Ties go to the smaller id; documents that share no term with
    an item are not returned.

    Rows of either table without an id take no part, and null texts have no terms.
    Items with one id are asked as one. Repeated documents are each counted and
    found. The documents are read twice for each chunk of items of
    ``CHUNK_LETTERS`` letters.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    letters = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = letters // CHUNK_LETTERS + 1
    found = []
    for chunk in range(chunks):
        wanted: dict[int, set[bytes]] = {}
        for item_id, text in asked.where(F.pmod(F.xxhash64("id"), F.lit(chunks)) == chunk).collect():
            wanted.setdefault(item_id, set()).update(terms((text or "").encode()))
        holding, documents, words = _count(texts, frozenset().union(*wanted.values()))
        numbers = {term: i for i, term in enumerate(sorted(holding))}
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in holding.items()}
        known = [(item_id, sorted(own & numbers.keys())) for item_id, own in sorted(wanted.items())]
        question = Question(numbers, [(item_id, np.array([numbers[t] for t in own]), np.array([weight[t] for t in own]))
                                      for item_id, own in known if own], documents, words)
        found.append(_ask(texts, question, k))
    if chunks > 1:
        found = [stored(part, "ranked-part") for part in found]
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
