"""SentencePiece BPE encoding and decoding with a table of prefixes.

Byte-pair encoding ends every prefix of a text with one certain token. An
automaton of all pieces finds the tokens that could end at a letter; the right
one is that which may follow the last token of the prefix before it. Two tokens
may follow each other if merging their joined text gives just these two. The ids
are then read backwards from the end of the table.
"""

from __future__ import annotations

import codecs
import functools
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerline.llm.staging import bounded

SPACE = "▁"
#: A task forgets the words and the pairs that it has looked at after this many different ones.
REMEMBERED = 500_000
#: No piece goes on over the border from other letters to a space, so a text is encoded in these parts.
PARTS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def _replace_each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("layerline-each-byte", _replace_each_byte)


class PieceCodec:
    """Encode and decode texts exactly as the SentencePiece model in ``model`` (the file's content) does.

    Takes BPE models with byte pieces that leave texts as they are but for one
    space before them, and whose pieces have spaces at their beginning only;
    refuses others.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        loaded = SentencePieceProcessor(model_proto=model)
        size = loaded.get_piece_size()
        pieces = [loaded.id_to_piece(i) for i in range(size)]
        special = [loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.scores = {p: loaded.get_score(i) for p, i in self.ids.items()}
        probe = " ﬁ  Ａ\n"
        if (loaded.normalize(probe) != SPACE + probe.replace(" ", SPACE) or any(SPACE in p.lstrip(SPACE) for p in self.ids)
                or not all(loaded.piece_to_id(f"<0x{b:02X}>") != loaded.unk_id() for b in range(256))):
            raise ValueError("The model needs byte pieces, texts left as they are, and spaces only at the beginning of pieces")
        self.byte_ids = [loaded.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (loaded.bos_id(), loaded.eos_id()))
        self.surface = [b"" if loaded.is_control(i) else loaded.decode([i]).encode() if loaded.is_unknown(i)
                        else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for byte, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([byte])
        self.spaced = {i for p, i in self.ids.items() if p.startswith(SPACE)}
        self.silent = [i for i in range(size) if loaded.is_control(i)]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.follows: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """The tokens of a short text by merging: the best pair first, of equal ones the leftmost.

        Remembers for each piece that results which two tokens made it.
        """
        tokens, scores = list(text), self.scores
        while len(tokens) > 1:
            best, at = max((scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])))
            if best == -np.inf:
                break
            if len(tokens) == 2:
                self.halves[text] = tokens[0], tokens[1]
            tokens[-at:2 - at] = [tokens[-at] + tokens[1 - at]]
        return tokens

    def _made_of(self, token: str) -> tuple[str, str] | None:
        """The two tokens whose merge made ``token``; None if merging never gives it."""
        if token not in self.halves:
            self.halves[token] = None
            self.merge(token)
        return self.halves[token]

    def may_follow(self, before: str, token: str) -> bool:
        """Whether ``token`` can come right after ``before``; after an empty one, whether it can come first."""
        key = before, token
        found = self.follows.get(key)
        if found is None:
            if len(self.follows) > REMEMBERED:
                self.follows.clear()
            if not before:
                found = len(token) == 1 or self._made_of(token) is not None
            elif before.startswith(SPACE * 2) or token.startswith(SPACE * 2):  # runs of spaces have equal scores
                found = self.merge(before + token) == [before, token]
            else:
                found = self._stay_apart(before, token)
            self.follows[key] = found
        return found

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge over the border between two tokens comes before those that make the two.

        Undoes the merges of both tokens from the last to the first and looks at the
        tokens beside the border each time.
        """
        scores = self.scores
        left_next = right_next = -np.inf  # scores of the merges that take in the tokens beside the border
        while True:
            across = scores.get(left + right)
            if across is not None and across > left_next and across >= right_next:
                return False
            left_made = scores[left] if len(left) > 1 else np.inf
            right_made = scores[right] if len(right) > 1 else np.inf
            if left_made == right_made == np.inf:
                return True
            halves = self._made_of(left if left_made < right_made else right)
            if halves is None:
                return False
            if left_made < right_made:
                left_next, left = left_made, halves[1]
            else:
                right_next, right = right_made, halves[0]

    def tokens(self, part: str) -> list[str]:
        """The tokens of a part of a text; letters without a piece are tokens too."""
        last, known = [""] * (len(part) + 1), self.follows.get
        for stop, piece in self.automaton.iter(part):
            if not last[stop + 1]:
                start = stop + 1 - len(piece)
                if start and not last[start]:  # letters without a piece
                    self._fill(part, last, start)
                fits = known((last[start], piece))
                if fits or fits is None and self.may_follow(last[start], piece):
                    last[stop + 1] = piece
        self._fill(part, last, len(part))
        found, at = [], len(part)
        while at:
            found.append(last[at])
            at -= len(last[at])
        return found[::-1]

    @staticmethod
    def _fill(part: str, last: list[str], stop: int) -> None:
        while stop and not last[stop]:
            last[stop] = part[stop - 1]
            stop -= 1

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers, without begin and end."""
        if not text:
            return b""
        known = self.parts
        if len(known) > REMEMBERED:
            known.clear()
        return b"".join([known.get(part) or self._encode_part(part) for part in PARTS.findall(SPACE + text.replace(" ", SPACE))])

    def _encode_part(self, part: str) -> bytes:
        ids: list[int] = []
        for token in self.tokens(part):
            if token in self.ids:
                ids.append(self.ids[token])
            else:
                ids += [self.byte_ids[b] for b in token.encode()]
        found = np.array(ids, "<u4").tobytes()
        if len(part) < 64:
            self.parts[part] = found
        return found

    def decode(self, ids: bytes) -> str:
        """The text of ids. One space at its beginning goes; bytes that are no text become U+FFFD each."""
        numbers = np.frombuffer(ids, "<u4")
        silent = np.flatnonzero(np.isin(numbers, self.silent))
        runs = [run[run_start:].tolist() for run, run_start in zip(np.split(numbers, silent), [0] + [1] * len(silent), strict=True)]
        text = "".join([b"".join(map(self.surface.__getitem__, run)).decode("utf-8", "layerline-each-byte") for run in runs])
        first = next((run[0] for run in runs if run), None)
        return text[1:] if first in self.spaced else text


@functools.lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _shared_model(df: DataFrame, model: str):
    with open(model, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text with begin and end: ``id_col`` and ``ids`` (little-endian unsigned 32-bit).

    ``model`` is the path of a SentencePiece BPE model that the driver can read.
    Whole texts are encoded; null text counts as empty and gives only begin and
    end. One row per row of ``docs``, repeated rows and null ids included.
    """
    shared = _shared_model(docs, model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in bounded(batches, 4 << 20):
            ids = [codec.begin + codec.encode(text) + codec.end for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], names=[id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, ids binary")


def decode_texts(encoded: DataFrame, model: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the ``decoded`` text of ``ids_col``, which is dropped; null ids give an empty text."""
    shared = _shared_model(encoded, model)
    others = [c for c in encoded.columns if c != ids_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in bounded(batches, 4 << 20):
            texts = [codec.decode(ids or b"") for ids in batch.column(0).to_pylist()]
            yield pa.record_batch([*batch.columns[1:], pa.array(texts, pa.string())], names=[*others, "decoded"])

    kept = "".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}, " for c in others)
    return encoded.select(ids_col, *[F.col(f"`{c}`") for c in others]).mapInArrow(decode, kept + "decoded string")
