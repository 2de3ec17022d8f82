"""Bounded slices of Arrow batches, for the corpus operators that run Python on texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

SLICE_BYTES = 8 << 20


def bounded(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``limit`` bytes (one row at least).

    A batch is limited by rows, so with long texts it can be large; the
    Python objects made from one slice stay small whatever the text lengths.
    """
    for batch in batches:
        rows = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
