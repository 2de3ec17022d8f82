"""Greedy word-piece token counts in linear time, without building the pieces.

The vocabulary becomes a trie. Where a word leaves the trie, a failure link
leads on to the node for what is left after taking the longest pieces, and the
number of pieces taken on the way is stored with the link. So each letter of a
word is read once and only numbers are added up. Where the vocabulary has pieces
for all bytes, a letter without a piece counts as its UTF-8 bytes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from layerline.llm.staging import bounded

#: A task forgets the words that it has counted after this many different ones.
REMEMBERED_WORDS = 300_000
#: What SentencePiece puts before each word.
WORD_START = "▁"
BYTE_PIECES = frozenset(f"<0x{byte:02X}>" for byte in range(256))


class PieceCounter:
    """Count the pieces of words for a vocabulary whose inner pieces begin with ``inner``.

    The longest piece that fits is taken first, from left to right. A word that
    can't be cut into pieces counts as one unknown token (-1). With all of
    ``BYTE_PIECES`` in the vocabulary, only words whose beginning has no piece are unknown.
    """

    def __init__(self, vocabulary: Iterable[str], inner: str = "##"):
        self.children: list[dict[str, int]] = [{}, {}]  # node 0 begins a word, node 1 goes on within it
        complete = [0, 0]  # how many tokens the piece that ends at a node counts for
        pieces = set(vocabulary)
        self.bytewise = pieces >= BYTE_PIECES
        if self.bytewise:
            pieces -= BYTE_PIECES
        for piece in pieces:
            node, rest = (1, piece[len(inner):]) if piece.startswith(inner) and piece != inner else (0, piece)
            for letter in rest:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    complete.append(0)
                node = self.children[node][letter]
            complete[node] = int(node > 1)
        if self.bytewise:
            for letter in {letter for below in self.children for letter in below}:
                if letter not in self.children[1]:
                    self.children[1][letter] = len(self.children)
                    self.children.append({})
                    complete.append(0)
                node = self.children[1][letter]
                complete[node] = complete[node] or len(letter.encode())
        self.link: list[int] = [-1] * len(self.children)
        self.popped = [0] * len(self.children)
        level = [0, 1]
        while level:
            below = []
            for parent in level:
                for letter, node in self.children[parent].items():
                    below.append(node)
                    if complete[node]:
                        self.link[node], self.popped[node] = 1, complete[node]
                        continue
                    target, count = self.link[parent], self.popped[parent]
                    while target >= 0 and letter not in self.children[target]:
                        count += self.popped[target]
                        target = self.link[target]
                    if target >= 0:
                        self.link[node], self.popped[node] = self.children[target][letter], count
            level = below

    def count(self, word: str) -> int:
        children, link, popped = self.children, self.link, self.popped
        node = total = 0
        for letter in word:
            while letter not in children[node]:
                if node == 1 and self.bytewise:
                    total += len(letter.encode())
                    break
                total += popped[node]
                node = link[node]
                if node < 0:
                    return -1
            else:
                node = children[node][letter]
        while node > 1:
            total += popped[node]
            node = link[node]
        return total if node == 1 or not word else -1


def sentencepiece_vocabulary(model: str) -> list[str]:
    """The pieces of a SentencePiece model, written with ``##`` for those that go on within a word.

    Words begin with ``WORD_START``, which is also a piece by itself. Byte pieces keep their names.
    """
    from sentencepiece import SentencePieceProcessor

    loaded = SentencePieceProcessor(model_file=model)
    pieces = [(loaded.id_to_piece(i), loaded.is_byte(i)) for i in range(loaded.get_piece_size())
              if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i))]
    # A text may hold the mark itself, so pieces that begin with it can also go on within a word.
    return [p for p, byte in pieces if byte or p.startswith(WORD_START)] + ["##" + p for p, byte in pieces if not byte]


@functools.lru_cache(maxsize=2)
def _counter(vocabulary: tuple[str, ...], inner: str) -> PieceCounter:
    return PieceCounter(vocabulary, inner)


class _Counts(dict):
    """Counts by word, filled as words are asked for."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, word: str) -> int:
        self[word] = found = self.count(word)
        return found


def count_tokens(docs: DataFrame, vocabulary: Iterable[str], inner: str = "##", id_col: str = "doc_id",
                 text_col: str = "text", start: str = "") -> DataFrame:
    """Greedy word-piece lengths of every text: ``id_col``, ``n_words``, ``n_tokens`` and ``n_unknown``.

    Words lie between white space and are looked up with ``start`` before them; an
    unknown word is one token. Null and empty texts have no words. One row per row
    of ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value, inner)
        counts = _Counts(lambda word: counter.count(start + word))
        for batch in bounded(batches):
            words, tokens, unknown = [], [], []
            for text in batch.column(1).to_pylist():
                found = [counts[word] for word in (text or "").split()]
                lost = found.count(-1)
                words.append(len(found))
                tokens.append(sum(found) + 2 * lost)
                unknown.append(lost)
                if len(counts) > REMEMBERED_WORDS:
                    counts.clear()
            yield pa.record_batch([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64()),
                                   pa.array(unknown, pa.int64())], names=[id_col, "n_words", "n_tokens", "n_unknown"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(measure, f"`{id_col}` {kind}, n_words long, n_tokens long, n_unknown long")
