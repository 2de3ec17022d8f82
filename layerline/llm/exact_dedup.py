"""Exact deduplication of arriving texts against an immutable snapshot.

A snapshot keeps one row per distinct text, cut into buckets by digest, and a
static binary fuse filter for each bucket. An arriving batch is first grouped
by itself, byte for byte. Its distinct digests then pass the filters; only
those that may be known are joined with the snapshot's rows, where the texts
themselves are compared.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerline.session import stored

FILTER_KEYS = 20_000
FILTER_SCHEMA = "bucket long, seed long, segment long, segments long, prints binary"


class FuseFilter(NamedTuple):
    """A static set of 64-bit keys: never misses one, and takes about 1 in 256 others for one.

    A key's 8-bit fingerprint is the exclusive or of three cells, which lie in
    three neighbouring segments of the table.
    """

    seed: int
    segment: int
    segments: int
    prints: np.ndarray

    def _cells(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        with np.errstate(over="ignore"):
            x = keys ^ np.uint64(self.seed * 0x9E3779B97F4A7C15 % 2**64)
            for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
                x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
            # The segment comes from the upper half of the hash, the cells within three segments from all of it.
            first = (x >> np.uint64(32)) * np.uint64(self.segments) >> np.uint64(32)
            inside = np.stack([x, x >> np.uint64(18), (x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)]) % np.uint64(self.segment)
        cells = (first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(self.segment) + inside
        return cells.astype(np.int64), (x ^ x >> np.uint64(29)).astype(np.uint8)

    def __contains__(self, key: int) -> bool:
        return bool(self.holds(np.array([key], np.uint64))[0])

    def holds(self, keys: np.ndarray) -> np.ndarray:
        cells, prints = self._cells(keys.astype(np.uint64))
        return np.bitwise_xor.reduce(self.prints[cells], axis=0) == prints

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Peel off keys that are alone in a cell, layer by layer, and fill the cells in reverse order."""
        keys = np.unique(keys.astype(np.uint64))
        n = max(len(keys), 2)
        segment = 2 ** max(2, int(math.log(n) / math.log(3.33) + 2.25))
        factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        segments = max(1, math.ceil(n * factor / segment) - 2)
        for seed in range(1_000):
            table = cls(seed, segment, segments, np.zeros((segments + 2) * segment, np.uint8))
            cells, prints = table._cells(keys)
            users = np.bincount(cells.ravel(), minlength=len(table.prints))
            who = np.zeros(len(table.prints), np.int64)  # the keys of a cell, combined; with one user, that key
            np.bitwise_xor.at(who, cells, np.arange(len(keys)))
            layers, alone = [], np.flatnonzero(users == 1)
            while len(alone):
                peeled, first = np.unique(who[alone], return_index=True)
                layers.append((peeled, alone[first]))
                np.subtract.at(users, cells[:, peeled], 1)
                np.bitwise_xor.at(who, cells[:, peeled], peeled)
                touched = np.unique(cells[:, peeled])
                alone = touched[users[touched] == 1]
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                for peeled, cell in reversed(layers):
                    table.prints[cell] = 0
                    table.prints[cell] = prints[peeled] ^ np.bitwise_xor.reduce(table.prints[cells[:, peeled]], axis=0)
                return table
        raise ValueError("no seed gives a filter")


class Snapshot(NamedTuple):
    """Distinct texts (``digest``, ``text``, ``last_id``, ``copies``, ``bucket``) and a filter per bucket."""

    texts: DataFrame
    filters: DataFrame
    buckets: int


def group_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: ``digest`` (SHA-256), ``text``, ``last_id`` and ``copies``. Null counts as empty.

    Texts are grouped by their bytes; each task first groups what it has read,
    so many copies of one text do not meet in one task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"), F.col(id_col).alias("id"))
    return rows.groupBy("digest", "text").agg(F.max("id").alias("last_id"), F.count("*").alias("copies"))


def take_snapshot(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Snapshot:
    """Store the distinct texts of ``docs`` with their filters. Nothing written here changes later."""
    texts = stored(group_texts(docs, id_col, text_col), "snapshot-texts")
    buckets = -(-texts.count() // FILTER_KEYS) or 1

    def build(group: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(group["key"].to_numpy().astype(np.uint64))
        return pd.DataFrame({"bucket": group["bucket"][:1], "seed": made.seed, "segment": made.segment,
                             "segments": made.segments, "prints": [made.prints.tobytes()]})

    keys = texts.select(*_filter_key(buckets))
    filters = stored(keys.groupBy("bucket").applyInPandas(build, FILTER_SCHEMA), "snapshot-filters")
    return Snapshot(texts, filters, buckets)


def _filter_key(buckets: int) -> list[F.Column]:
    key = F.xxhash64("digest")
    return [key.alias("key"), F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket")]


def screen(digests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The rows of ``digests`` (distinct) that the snapshot may hold: all that it does, and about 1 in 256 others."""
    def check(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or filters.empty:
            return rows[["digest"]][:0]
        own = filters.iloc[0]
        table = FuseFilter(int(own["seed"]), int(own["segment"]), int(own["segments"]), np.frombuffer(own["prints"], np.uint8))
        return rows.loc[table.holds(rows["key"].to_numpy().astype(np.uint64)), ["digest"]]

    keyed = digests.select("digest", *_filter_key(snapshot.buckets))
    return keyed.groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket")).applyInPandas(check, "digest binary")


def match_batch(batch: DataFrame, snapshot: Snapshot, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group an arriving batch and match it with the snapshot.

    Returns the groups of equal texts over both, as ``digest``, ``check`` (a
    second hash of the text), ``keep_id`` (the largest id) and ``group_size``.
    """
    arrived = stored(group_texts(batch, id_col, text_col), "arrived-texts")
    suspects = stored(screen(arrived.select("digest").distinct(), snapshot), "arrived-suspects")
    row = ["digest", F.xxhash64("text").alias("check"), "last_id", "copies"]
    again = arrived.join(suspects, "digest", "left_semi").select("digest", "text")
    known = snapshot.texts.join(suspects, "digest", "left_semi").join(again, ["digest", "text"], "left_semi")
    known = stored(known.select(*row), "known-texts")
    older = snapshot.texts.where("copies > 1").select(*row).join(known, ["digest", "check"], "left_anti")
    return known.unionByName(arrived.select(*row)).unionByName(older).groupBy("digest", "check").agg(
        F.max("last_id").alias("keep_id"), F.sum("copies").alias("group_size"))


def mark_duplicates(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id that stays of its text, the number of equal texts, and if it stays itself.

    ``groups`` come from ``match_batch``. A null id counts as the smallest.
    Repeated rows with one id stay or go together.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("_check"))
    repeated = groups.where("group_size > 1").select(F.lower(F.hex("digest")).alias("text_sha256"), F.col("check").alias("_check"),
                                                     "keep_id", "group_size")
    size = F.coalesce("group_size", F.lit(1)).cast("long")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(repeated, ["text_sha256", "_check"], "left").select(
        "doc_id", keep.alias("keep_id"), size.alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
