"""Remove passages of several lines that repeat across documents.

A rolling hash over the hashes of a text's lines chooses where chunks begin: at
the lowest hash within every ``REACH`` words, so that a shared passage has the same
chunks in all texts, whatever stands before it. Chunks that several documents hold
show where to look closer. Around them, from each line on and back from each line,
the shortest run of lines that makes a passage is taken. Such runs depend on
nothing but their own lines and cover a longer passage whole, so a match grows
line by line as far as the texts agree with any other document. Runs are compared byte by
byte, and only the first occurrence of each stays.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerline.llm.staging import bounded

#: A line of as many words is a passage by itself.
LONG_LINE = 40
#: Several lines with fewer words, such as headings or lists of two words, may repeat.
LEAST_WORDS = 10
#: A line of at most as many words between a repeated passage and other text stays: it may be that text's.
HEADING_WORDS = 2
#: Every shared passage of as many words holds a common chunk, and all of it lies within as many words of one.
REACH = 20

_MODULUS = (1 << 61) - 1
#: Powers of the rolling hash's base, as far as the shortest passages have lines.
_POWERS = [pow(0x1F3D5B79A2C4E687, n, _MODULUS) for n in range(LEAST_WORDS + 1)]


def is_passage(lines: int, words: int) -> bool:
    return words >= LONG_LINE or lines > 1 and words >= LEAST_WORDS


def _words(line: str) -> int:
    return line.count(" ") + 1


def shortest_passages(lines: list[str]) -> list[tuple[int, int]]:
    """Where the shortest passages from each line on and back from each line begin and end, in order."""
    words = [_words(line) for line in lines]
    spans = set()
    stop = total = 0
    for start in range(len(lines)):
        while stop < len(lines) and not is_passage(stop - start, total):
            total += words[stop]
            stop += 1
        if not is_passage(stop - start, total):
            break
        spans.add((start, stop))
        total -= words[start]
    start = total = 0
    for stop in range(1, len(lines) + 1):
        total += words[stop - 1]
        while is_passage(stop - start - 1, total - words[start]):
            total -= words[start]
            start += 1
        if is_passage(stop - start, total):
            spans.add((start, stop))
    return sorted(spans)


class Passages:
    """The lines of a text with its shortest passages: where they begin and end, and digests of them."""

    def __init__(self, text: str):
        self.lines = text.split("\n")
        self.spans = shortest_passages(self.lines)
        self._hashes = [blake2b(line.encode("utf-8", "surrogatepass"), digest_size=16).digest() for line in self.lines]
        self.digests = [blake2b(b"".join(self._hashes[start:stop]), digest_size=16).digest() for start, stop in self.spans]
        self._words = [0, *accumulate(map(_words, self.lines))]  # before each line

    def _rolling_hashes(self) -> list[int]:
        rolled = [0]
        for line in self._hashes:
            rolled.append((rolled[-1] * _POWERS[1] + int.from_bytes(line[:7], "little")) % _MODULUS)
        return [(rolled[stop] - rolled[start] * _POWERS[stop - start]) % _MODULUS for start, stop in self.spans]

    def chunks(self) -> set[int]:
        """Numbers of the passages with the lowest rolling hash among those within ``REACH`` words from some passage's begin."""
        hashes, words = self._rolling_hashes(), self._words
        chosen: set[int] = set()
        window: deque[int] = deque()
        after = 0
        for number, (start, _) in enumerate(self.spans):
            while after < len(self.spans) and (after <= number or words[self.spans[after][1]] <= words[start] + REACH):
                while window and hashes[window[-1]] > hashes[after]:
                    window.pop()
                window.append(after)
                after += 1
            while window[0] < number:
                window.popleft()
            chosen.add(window[0])
        return chosen

    def around(self, chunks: set[bytes]) -> Iterator[int]:
        """Numbers of the passages whose lines all lie within ``REACH`` words of one of ``chunks``."""
        near = [False] * len(self.lines)
        for (start, stop), digest in zip(self.spans, self.digests, strict=True):
            if digest in chunks:
                low = bisect_right(self._words, self._words[start] - REACH)
                high = bisect_left(self._words, self._words[stop] + REACH) - 1
                near[low:high] = [True] * (high - low)
        return (number for number, (start, stop) in enumerate(self.spans) if all(near[start:stop]))


def without_repeats(text: str, repeated: set[bytes]) -> str:
    """``text`` without its passages with digests in ``repeated`` and those that repeat an earlier one of the text."""
    passages = Passages(text)
    lines = passages.lines
    first_stop: dict[bytes, int] = {}
    gone = [False] * len(lines)
    for (start, stop), digest in zip(passages.spans, passages.digests, strict=True):
        if first_stop.setdefault(digest, stop) <= start or digest in repeated:
            gone[start:stop] = [True] * (stop - start)
    kept, at = [], 0
    while at < len(lines):
        start = at
        while at < len(lines) and gone[at] == gone[start]:
            at += 1
        if not gone[start]:
            kept += lines[start:at]
            continue
        first, last = start, at
        while start and first < last and _words(lines[first]) <= HEADING_WORDS:
            first += 1
        while at < len(lines) and first < last and _words(lines[last - 1]) <= HEADING_WORDS:
            last -= 1
        if is_passage(last - first, sum(map(_words, lines[first:last]))):
            kept += lines[start:first] + lines[last:at]
        else:
            kept += lines[start:at]
    return "\n".join(kept)


def _per_text(take: Callable[[str, set[bytes]], Iterable[tuple]], names: list[str], text_col: str):
    """A function over batches of ``row``, ``id`` and ``found`` (digests) that gives the id with each tuple of ``take``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            texts, found = batch.column(0).field(text_col).to_pylist(), batch.column(2).to_pylist()
            for start in range(0, len(texts), 256):
                rows, parts = [], []
                for row in range(start, min(start + 256, len(texts))):
                    own = list(take(texts[row] or "", set(found[row] or ())))
                    rows += [row] * len(own)
                    parts += own
                columns = zip(*parts, strict=True) if parts else [[]] * len(names)
                yield pa.record_batch([batch.column(1).take(pa.array(rows, pa.int64())), *[pa.array(c, pa.binary()) for c in columns]],
                                      names=["id", *names])

    return run


def _chunk_digests(text: str, _: set[bytes]) -> Iterable[tuple[bytes]]:
    passages = Passages(text)
    return {(passages.digests[number],) for number in passages.chunks()}


def _passages_around(text: str, chunks: set[bytes]) -> Iterable[tuple[bytes, bytes]]:
    if not chunks:
        return ()
    passages = Passages(text)
    return {passages.digests[n]: (passages.digests[n], "\n".join(passages.lines[slice(*passages.spans[n])]).encode("utf-8", "surrogatepass"))
            for n in passages.around(chunks)}.values()


def _with_digests(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """``texts`` (``row``, ``id``) with the ``digest`` values of their id as ``found``."""
    return texts.join(digests.groupBy("id").agg(F.collect_set("digest").alias("found")), "id", "left").select("row", "id", "found")


def repeated_passages(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Passages that a document with a smaller id has too, as ``id`` and ``digest``. ``texts`` has ``row`` and ``id``."""
    kind = texts.schema["id"].dataType.simpleString()
    named = texts.where("id is not null").select(F.struct(F.col(f"row.`{text_col}`").alias(text_col)).alias("row"), "id",
                                                 F.lit(None).cast("array<binary>").alias("found"))
    chunks = named.mapInArrow(_per_text(_chunk_digests, ["digest"], text_col), f"id {kind}, digest binary")
    # Each task groups its own copies first, here and below.
    common = chunks.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1")
    passages = _with_digests(texts, chunks.join(common, "digest")).mapInArrow(
        _per_text(_passages_around, ["digest", "lines"], text_col), f"id {kind}, digest binary, lines binary")
    copies = passages.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                            F.min("lines").alias("lines"), F.max("lines").alias("same")).where("first < last and lines = same")
    return passages.join(copies.select("digest", "first"), "digest").where("id != first").select("id", "digest")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of ``text_col``; one row per row, all columns kept.

    Whatever run of whole lines two documents share goes from the later one if it
    has ``REACH`` words in several lines, or ``LONG_LINE`` in one. Of shorter runs, down to
    ``LEAST_WORDS`` words in several lines, those go that are or lie near a common chunk.
    A text that consists of repeated passages alone becomes empty. Null text
    stays null. Rows with a null id lose only what repeats within their own text, and
    repeated rows with one id count as one document.
    """
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"))
    joined = _with_digests(texts, repeated_passages(texts, text_col))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            texts = [without_repeats(t, set(s or ())) if t else t
                     for t, s in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    others = F.struct(*[F.lit(None).alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
    kinds = ", ".join(f"`{f.name}`: {'string' if f.name == text_col else f.dataType.simpleString()}" for f in docs.schema)
    cleaned = joined.select(others.cast(f"struct<{kinds}>").alias("row"), F.col(f"row.`{text_col}`").alias("text"), "found").mapInArrow(
        clean, f"row struct<{kinds}>, text string")
    return cleaned.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
