"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

The anchors of a chunk are joined into a spanning tree of short edges. A row's
score at an anchor differs from its score at the anchor's parent by no more than
the length of the edge times the row's norm. So the scores at the parent bound
those at the child, and only rows whose bounds reach into a wanted window of
scores are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerline.llm.blocks import answers, ask_blocks, matrix
from layerline.llm.topk import LIMIT, quantised
from layerline.session import stored

BLOCK_ROWS = 16_384
CHUNK_ANCHORS = 256


class ScoredBlock:
    """The vectors of a block, ordered by label and id."""

    def __init__(self, rows: pa.StructArray):
        ids, labels, components = rows.field("id").to_numpy(), np.array(rows.field("label").to_pylist()), matrix(rows)
        order = np.lexsort((ids, labels))
        self.ids, self.labels, self.components = ids[order], labels[order], components[order]
        self.values = self.components.astype(np.float64)
        self.norms = np.linalg.norm(self.values, axis=1)
        self.largest = float(np.abs(self.values).max())

    def scores(self, anchor: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Exact inner products of the rows ``at`` some places with ``anchor``."""
        if self.largest * float(np.abs(anchor.astype(float)).max()) * len(anchor) < 2**53:  # doubles are exact
            return (self.values[at] @ anchor.astype(np.float64)).astype(np.int64)
        found = self.components[at].astype(object) @ anchor.astype(object)
        if any(not -LIMIT <= score < LIMIT for score in found):
            raise OverflowError("A score can't fit a long; a smaller scale gives smaller scores")
        return found.astype(np.int64)

    def best(self, at: np.ndarray, scores: np.ndarray, k: int) -> Iterator[tuple[int, int]]:
        """Ids and scores of the ``k`` highest scores, ties by smaller id."""
        if len(scores) > k:
            kept = scores >= np.partition(scores, -k)[-k]
            at, scores = at[kept], scores[kept]
        order = np.lexsort((self.ids[at], -scores))[:k]
        return zip(self.ids[at[order]].tolist(), scores[order].tolist(), strict=True)


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """The shortest spanning tree of some points: (point, its parent or -1, distance), children after parents, branch by branch."""
    near, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    open_ = np.ones(len(points), bool)
    children: list[list[int]] = [[] for _ in points]
    length = np.zeros(len(points))
    at = 0
    for _ in range(len(points) - 1):
        open_[at] = False
        away = np.linalg.norm(points - points[at], axis=1)
        closer = open_ & (away < near)
        near[closer], parent[closer] = away[closer], at
        at = int(np.where(open_, near, np.inf).argmin())
        if not open_[at]:  # all that are left are infinitely far
            at = int(open_.argmax())
            parent[at] = 0 if parent[at] < 0 else parent[at]
        children[parent[at]].append(at)
        length[at] = near[at]
    found, todo = [], [0]
    while todo:
        at = todo.pop()
        found.append((at, int(parent[at]), float(length[at])))
        todo += children[at]
    return found


class Bounds:
    """Lowest and highest possible scores of a block's rows, anchor by anchor along a spanning tree."""

    def __init__(self, block: ScoredBlock, anchors: np.ndarray):
        self.block, self.anchors = block, anchors
        self.tree = spanning_tree(anchors.astype(np.float64))
        self.waiting = np.bincount([p for _, p, _ in self.tree if p >= 0], minlength=len(anchors))
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __iter__(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each anchor's place with the bounds, which ``rescore`` narrows before the anchor's children take them over."""
        for at, parent, length in self.tree:
            if parent < 0:
                exact = self.block.scores(self.anchors[at], np.arange(len(self.block.ids))).astype(np.float64)
                low, high = exact, exact.copy()
            else:
                low, high = self.known[parent]
                # The second part covers rounding.
                reach = length * self.block.norms + 1e-9 * self.block.norms * np.linalg.norm(self.anchors[at].astype(float)) + 1
                low, high = low - reach, high + reach
                self.waiting[parent] -= 1
                if not self.waiting[parent]:
                    del self.known[parent]
            if self.waiting[at]:
                self.known[at] = low, high
            yield at, low, high

    def rescore(self, at: int, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        scores = self.block.scores(self.anchors[at], rows)
        low[rows] = high[rows] = scores
        return scores


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, lowest_percent: int = 80,
                        scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For every anchor and each of its best positives, the best rows of other labels that score nearly as high.

    Both tables have ``id_col``, ``vector_col`` and ``label_col``. Components are
    ``floor(scale * x)`` and scores inner products; higher scores come first, ties
    by smaller id. An anchor's positives are the first ``positives`` rows of its
    label; a positive's negatives are the first ``negatives`` rows of other labels
    that score from ``lowest_percent`` to 100 percent of the positive. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1, among the negatives of a
    positive), ``negative_id``, ``positive_score``, ``negative_score`` and
    ``positive_rank``.

    Rows without id or label, and vectors that are null, empty or hold null or
    non-finite numbers take no part. Rows with the anchor's id are never its
    partners; other repeated rows count each. Of anchors with one id, the first by
    label and vector asks. Vectors meet only those of their length. The search fails
    if a component or a score can't fit a long.
    """
    def whole(rows: DataFrame) -> DataFrame:
        labelled = rows.where(F.col(label_col).isNotNull()).select(
            F.col(id_col).alias("_id"), F.col(vector_col).alias("_vector"), F.col(label_col).cast("string").alias("label"))
        return quantised(labelled, scale, "_id", "_vector", "label")

    stock = stored(whole(vectors), "labelled-vectors")
    first = F.min(F.struct("label", "components", "width")).alias("row")
    asked = stored(whole(anchors).groupBy("id").agg(first).select("id", "row.*"), "anchors")

    def find_positives(block: ScoredBlock, chunk: pa.StructArray) -> pa.RecordBatch:
        ids, labels, found = chunk.field("id").to_pylist(), chunk.field("label").to_pylist(), []
        bounds = Bounds(block, matrix(chunk))
        for at, low, high in bounds:
            same = np.arange(np.searchsorted(block.labels, labels[at]), np.searchsorted(block.labels, labels[at], "right"))
            same = same[block.ids[same] != ids[at]]
            if len(same) > positives:
                same = same[high[same] >= np.partition(low[same], -positives)[-positives]]
            found += [(ids[at], *pair) for pair in block.best(same, bounds.rescore(at, same, low, high), positives)]
        return answers(found, ["anchor_id", "positive_id", "positive_score"])

    local = ask_blocks(stock, asked, ScoredBlock, find_positives, "anchor_id long, positive_id long, positive_score long", BLOCK_ROWS, CHUNK_ANCHORS)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    best = local.withColumn("positive_rank", place).where(F.col("positive_rank") <= positives)
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_rank", "positive_id", "positive_score"))).alias("positives"))
    paired = stored(asked.join(windows, "id"), "anchors-with-positives")

    def find_negatives(block: ScoredBlock, chunk: pa.StructArray) -> pa.RecordBatch:
        ids, labels, wanted, found = *(chunk.field(c).to_pylist() for c in ("id", "label", "positives")), []
        bounds = Bounds(block, matrix(chunk))
        for at, low, high in bounds:
            ranges = [(-(-lowest_percent * p["positive_score"] // 100), p["positive_score"]) for p in wanted[at]]
            reached = np.zeros(len(block.ids), bool)
            for lowest, highest in ranges:
                if lowest <= highest:
                    reached |= (high >= lowest) & (low <= highest)
            others = np.flatnonzero(reached & (block.labels != labels[at]) & (block.ids != ids[at]))
            scores = bounds.rescore(at, others, low, high)
            for positive, (lowest, highest) in zip(wanted[at], ranges, strict=True):
                inside = (scores >= lowest) & (scores <= highest)
                found += [(ids[at], *positive.values(), *pair) for pair in block.best(others[inside], scores[inside], negatives)]
        return answers(found, ["anchor_id", "positive_rank", "positive_id", "positive_score", "negative_id", "negative_score"])

    local = ask_blocks(stock, paired, ScoredBlock, find_negatives,
                       "anchor_id long, positive_rank long, positive_id long, positive_score long, negative_id long, negative_score long",
                       BLOCK_ROWS, CHUNK_ANCHORS)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_rank").orderBy(F.desc("negative_score"), "negative_id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score", F.col("positive_rank").cast("int").alias("positive_rank"))
