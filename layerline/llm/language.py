"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are
bound into one vector by rotating each by its position and multiplying; the
vectors of all of a text's trigrams are added up (bundled). A language's
prototype is the bundle of its labelled texts, and a text gets the language
whose prototype has the largest cosine with its own bundle.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.llm.staging import bounded

DIMENSIONS = 1024
#: Letters other than a-z share the classes from 27 on by code point; class 0 stands for anything else.
CLASSES = 128
SLICE_BYTES = 1 << 20
#: The largest table of texts and trigrams, and how many trigram vectors are drawn up at once.
TABLE_CELLS = 4_000_000
VECTORS_AT_ONCE = 2_048


@functools.lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    classes = np.zeros(0x110000, np.uint8)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    classes[letters] = 27 + letters % (CLASSES - 27)
    classes[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return classes


@functools.lru_cache(maxsize=1)
def _letter_vectors() -> list[np.ndarray]:
    """The vectors of all classes, rotated for each of the three positions of a trigram."""
    drawn = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (CLASSES, DIMENSIONS))
    return [np.roll(drawn, shift, axis=1) for shift in (2, 1, 0)]


def bundle_texts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the vectors of each text's letter trigrams, one row per text, and how many letters each has.

    Texts are lower-cased. Whatever is not a letter parts words, as do the text's ends.
    """
    joined = "".join(f" {(t or '').lower()} " for t in texts)
    classes = _letter_classes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")]
    lengths = np.array([len((t or "").lower()) + 2 for t in texts])
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    letters = np.bincount(owner, classes > 0, len(texts))
    wanted = (classes > 0) | np.append(True, classes[:-1] > 0)
    classes, owner = classes[wanted].astype(np.int32), owner[wanted]
    grams = (classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:]
    centred = classes[1:-1] > 0
    return _bundle(grams[centred], owner[1:-1][centred], len(texts)), letters


def _bundle(grams: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Add up the vectors of ``grams`` by their text. Texts with many different trigrams are halved until their table is small."""
    known = np.flatnonzero(np.bincount(grams, minlength=1))
    if texts > 1 and texts * len(known) > TABLE_CELLS:
        half = texts // 2
        at = int(np.searchsorted(owner, half))
        return np.concatenate([_bundle(grams[:at], owner[:at], half), _bundle(grams[at:], owner[at:] - half, texts - half)])
    number = np.zeros(CLASSES**3, np.int32)
    number[known] = np.arange(len(known))
    counts = np.bincount(owner * len(known) + number[grams], minlength=texts * len(known)).reshape(texts, len(known)).astype(np.float32)
    first, second, third = _letter_vectors()
    total = np.zeros((texts, DIMENSIONS), np.float32)
    for at in range(0, len(known), VECTORS_AT_ONCE):
        some = known[at:at + VECTORS_AT_ONCE]
        vectors = first[some // CLASSES**2] * second[some // CLASSES % CLASSES] * third[some % CLASSES]
        total += counts[:, at:at + VECTORS_AT_ONCE] @ vectors.astype(np.float32)
    return total


class LanguageProfiles(NamedTuple):
    """Language names and their prototypes, one row each, of length 1."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language and cosine (0 to 1) of each text; ``und`` and 0 without letters or without any profile."""
        bundles, letters = bundle_texts(texts)
        if not self.languages or not letters.any():
            return ["und"] * len(texts), np.zeros(len(texts))
        norms = np.maximum(np.linalg.norm(bundles, axis=1), 1e-9)
        cosines = bundles @ self.prototypes.T / norms[:, None]
        best = cosines.argmax(axis=1)
        score = np.where(letters > 0, np.clip(cosines.max(axis=1), 0, 1), 0.0)
        return [self.languages[b] if n else "und" for b, n in zip(best, letters, strict=True)], score.astype(float)


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageProfiles:
    """Bundle all labelled texts into a prototype for each language.

    Each task adds up its own texts, Spark adds the sums of the tasks, and the
    driver receives one vector per language. Rows without text or language
    teach nothing.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in bounded(batches, SLICE_BYTES):
            bundles, _ = bundle_texts(batch.column(0).to_pylist())
            langs = np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + bundles[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pa.record_batch([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()),
                                   pa.array(total, pa.float64())], names=["lang", "at", "value"])

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sums = rows.mapInArrow(bundle, "lang string, at int, value double").groupBy("lang", "at").agg(F.sum("value").alias("value"))
    values: dict[str, np.ndarray] = {}
    for lang, at, value in sums.collect():  # languages x dimensions
        values.setdefault(lang, np.zeros(DIMENSIONS))[at] = value
    languages = sorted(lang for lang, v in values.items() if v.any())
    prototypes = np.array([values[x] / np.linalg.norm(values[x]) for x in languages], np.float32)
    return LanguageProfiles(languages, prototypes)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, id_col: str = "doc_id", text_col: str = "text",
                       whole_rows: bool = False) -> DataFrame:
    """Predict the language of every text, one row per row of ``docs``, repeated rows and null ids included.

    Returns ``id_col``, ``lang_pred`` and ``score``; with ``whole_rows`` all columns
    of ``docs`` in a struct ``row`` in place of ``id_col``.
    """
    given = docs if whole_rows else docs.select(id_col, text_col)
    kept = docs.schema if whole_rows else T.StructType([docs.schema[id_col]])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, SLICE_BYTES):
            rows = batch.column(0)
            lang, score = profiles.identify(rows.field(text_col).to_pylist())
            row = pa.StructArray.from_arrays([rows.field(f.name) for f in kept], names=kept.names)
            yield pa.record_batch([row, pa.array(lang, pa.string()), pa.array(score, pa.float64())], names=["row", "lang_pred", "score"])

    schema = T.StructType([T.StructField("row", kept), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    found = given.select(F.struct("*").alias("row")).mapInArrow(predict, schema)
    return found if whole_rows else found.select(F.col("row")[id_col].alias(id_col), "lang_pred", "score")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the quarter of the documents that is kept from learning, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
