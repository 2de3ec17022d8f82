"""Exact top-k search by inner product with a bit-sliced index.

Vectors are quantised to whole numbers. For each block of vectors and each
attribute, the index holds one bitmap per binary digit. A query's scores are
added up for all vectors of a block at once with bitwise adders; the best are
then found from the most significant digit of the sums downward, and ties at
the border are resolved by id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerline.llm.blocks import answers, ask_blocks, matrix
from layerline.session import stored

BLOCK_ROWS = 32_768
CHUNK_QUERIES = 256
#: Components and scores are 64-bit whole numbers below this, and not below its negative.
LIMIT = 2**63


def quantised(vectors: DataFrame, scale: float, id_col: str, vector_col: str, *kept: str) -> DataFrame:
    """``id``, whole-number ``components``, their number ``width`` and the columns ``kept``; vectors that are null, empty or hold null or non-finite numbers are left out."""
    def quantise(x: Column) -> Column:
        scaled = x.cast("double") * scale
        fits = (scaled >= -float(LIMIT)) & (scaled < float(LIMIT))
        return F.when(fits, F.floor(scaled)).otherwise(F.raise_error(F.concat(F.lit("Scores can't fit a long: a vector has the component "), x)))

    whole = F.transform(F.col(vector_col), quantise)
    usable = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)))
    fit = F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & F.col(id_col).isNotNull()
    return vectors.where(fit & usable).select(F.col(id_col).cast("long").alias("id"), whole.alias("components"),
                                              F.size(vector_col).alias("width"), *kept)


def add_bitmaps(columns: list[list[np.ndarray]], words: int) -> list[np.ndarray]:
    """Add numbers given as bitmaps: ``columns[d]`` has those of digit d. Returns the sum's digits, lowest first."""
    sums, digit = [], 0
    while digit < len(columns):
        column = columns[digit]
        while len(column) > 1:
            if digit + 1 == len(columns):
                columns.append([])
            a, b = column.pop(), column.pop()
            half = a ^ b
            if column:
                c = column.pop()
                column.append(half ^ c)
                columns[digit + 1].append((a & b) | (half & c))
            else:
                column.append(half)
                columns[digit + 1].append(a & b)
        sums.append(column[0] if column else np.zeros(words, np.uint64))
        digit += 1
    return sums


def select_top(sums: list[np.ndarray], among: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest sums in the bitmap ``among``; of equal ones at the border, the first."""
    sure, open_ = np.zeros_like(among), among
    for slice_ in reversed(sums):
        high = open_ & slice_
        count = int(np.bitwise_count(sure | high).sum())
        if count > k:
            open_ = high
        else:
            sure, open_ = sure | high, open_ & ~slice_
            if count == k:
                return _positions(sure)
    lacking = k - int(np.bitwise_count(sure).sum())
    return np.concatenate([_positions(sure), _positions(open_)[:lacking]])


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


class SlicedBlock:
    """The bitmaps of a block of vectors with ascending ids."""

    def __init__(self, ids: np.ndarray, components: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.components = ids[order], components[order]
        self.low = int(self.components.min())
        self.digits = max(1, (int(self.components.max()) - self.low).bit_length())
        self.words = -(-len(ids) // 64)
        raised = np.zeros((self.components.shape[1], self.words * 64), np.int64)
        raised[:, : len(ids)] = (self.components - self.low).T
        self.slices = [np.packbits((raised >> d & 1).astype(bool), axis=1, bitorder="little").view(np.uint64) for d in range(self.digits)]
        self.all = np.packbits(np.arange(self.words * 64) < len(ids), bitorder="little").view(np.uint64)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors of the block, those with the query's own id left out.

        A negative weight counts the digits' complements instead, which shifts
        all sums by the same amount.
        """
        columns: list[list[np.ndarray]] = [[] for _ in range(self.digits)]
        for at, weight in enumerate(query.tolist()):
            for shift in range(abs(weight).bit_length()):
                if abs(weight) >> shift & 1:
                    while len(columns) < self.digits + shift:
                        columns.append([])
                    for digit in range(self.digits):
                        bitmap = self.slices[digit][at]
                        columns[digit + shift].append(~bitmap if weight < 0 else bitmap)
        among = self.all.copy()
        for own in range(*np.searchsorted(self.ids, [query_id, query_id + 1])):
            among[own // 64] &= ~np.uint64(1 << own % 64)
        best = select_top(add_bitmaps(columns, self.words), among, k)
        scores = self.components[best].astype(object) @ query.astype(object)  # whole numbers of any size
        if any(not -LIMIT <= score < LIMIT for score in scores):
            raise OverflowError(f"A score of query {query_id} can't fit a long; a smaller scale gives smaller scores")
        return self.ids[best], scores


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``id_col`` and ``vector_col``. Components are
    ``floor(scale * x)``. Vectors meet queries of the same length only, and
    never one with the query's id. Ties go to the smaller id. Vectors that are
    null, empty or hold null or non-finite numbers take no part. The search fails
    if a component or a score can't fit a long. Every block of vectors is indexed once
    and searched for every query.
    """
    stock = stored(quantised(vectors, scale, id_col, vector_col), "search-vectors")
    asked = stored(quantised(queries, scale, id_col, vector_col), "search-queries")

    def index(rows: pa.StructArray) -> SlicedBlock:
        return SlicedBlock(rows.field("id").to_numpy(), matrix(rows))

    def search(block: SlicedBlock, chunk: pa.StructArray) -> pa.RecordBatch:
        found = []
        for query_id, query in zip(chunk.field("id").to_pylist(), matrix(chunk), strict=True):
            ids, scores = block.search(query_id, query, k)
            found += zip([query_id] * len(ids), ids.tolist(), scores.tolist(), strict=True)
        return answers(found, ["query_id", "vec_id", "score"])

    best = ask_blocks(stock, asked, index, search, "query_id long, vec_id long, score long", BLOCK_ROWS, CHUNK_QUERIES)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
