"""Ask every block of a table every query, each block being indexed once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ask_blocks(stock: DataFrame, queries: DataFrame, index: Callable[[pa.StructArray], Any],
               answer: Callable[[Any, pa.StructArray], pa.RecordBatch], schema: str, block_rows: int, chunk_queries: int) -> DataFrame:
    """The answers of all blocks of ``stock`` to all ``queries``.

    Both are stored tables with ``id`` and ``width``; rows of one width meet. A
    task reads the rows of a block and passes them to ``index``, then the queries
    stream past it and go to ``answer`` in chunks, so a task holds one block and one
    chunk. The rows of ``stock`` are moved once, the queries once for each block.
    """
    blocks, chunks = -(-stock.count() // block_rows) or 1, -(-queries.count() // chunk_queries) or 1
    row, query = (F.struct(*[F.col(c) for c in df.columns]) for df in (stock, queries))
    placed = stock.select("width", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(-1).alias("chunk"), row.alias("row"))
    asked = queries.select("width", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                           F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"), query.alias("query"))
    met = (placed.unionByName(asked, allowMissingColumns=True).repartition(blocks, "width", "block")
           .sortWithinPartitions("width", "block", "chunk"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = indexed = None
        for key, rows in _groups(batches):
            if key[2] < 0:
                current, indexed = key[:2], index(rows.column("row").combine_chunks())
            elif current == key[:2]:
                yield answer(indexed, rows.column("query").combine_chunks())

    return met.mapInArrow(run, schema)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int, int], pa.Table]]:
    """Runs of rows with equal (width, block, chunk)."""
    held: list[pa.RecordBatch] = []
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("width", "block", "chunk")], axis=1)
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(starts, starts[1:]):
            key = tuple(keys[start].tolist())
            if key != before and held:
                yield before, pa.Table.from_batches(held)
                held = []
            before = key
            held.append(batch.slice(start, stop - start))
    if held:
        yield before, pa.Table.from_batches(held)


def matrix(rows: pa.StructArray) -> np.ndarray:
    """The ``components`` of rows of one width, a row each."""
    return rows.field("components").flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def answers(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Rows of whole numbers as a record batch."""
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)
