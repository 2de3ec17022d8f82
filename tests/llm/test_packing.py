"""Packing keeps every token, fills sequences without gaps and comes close to the fewest sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from layerline.llm.packing import TextEncoder, encoder, pack_documents, plan_sequences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", None, " ", "a", "don't\n\n  stop  ", "Grüße, 12½ ² Ⅷ 東京　x\x1c\x85y", "x" * 5000, "🙂🙂 naïve\t\t_under_score_", "word " * 3000,
       "one <|endoftext|>\n<|endoftext|><|endoftext |> two"]


def test_ids_equal_those_of_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(VOCABULARY)
    with open(VOCABULARY, "rb") as file:
        own = encoder(file.read())
    for text in filter(None, ODD):
        assert own.encode(text, allowed_special="all") == reference.encode(text, add_special_tokens=False).ids


def test_long_white_space_gets_the_same_ids():
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(VOCABULARY)
    with open(VOCABULARY, "rb") as file:
        own = TextEncoder(file.read())
    for text in (" " * 1_100_000 + "end", "start" + "\n \t" * 400_000):  # made-up texts that the fast encoder refuses
        assert own.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_added_tokens_in_texts_have_their_own_id(documents):
    ids = pack_documents(documents([(1, "a<|endoftext|>a", None, None)]), VOCABULARY).first().ids
    first, *between, last, end = np.frombuffer(ids, "<u4").tolist()
    assert between == [50256] and first == last and end == 0


def test_pieces_cover_documents_and_fill_sequences(documents):
    rows = [(i, text, "en", "s") for i, text in enumerate(ODD * 3)] + [(None, "no id", None, None)]
    placed = pack_documents(documents(rows), VOCABULARY, 64).collect()
    with open(VOCABULARY, "rb") as file:
        own = encoder(file.read())
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in placed:
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append((row.offset, row.length))
    assert len(by_document) == len(rows)
    for doc_id, text, *_ in rows:
        pieces = sorted(by_document[doc_id], key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == own.encode(text or "", allowed_special="all") + [0]
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert all(r.length == 64 for r in pieces[1:]) and zlib.crc32(pieces[0].ids) >= 0
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_no_documents_give_no_pieces(documents):
    assert pack_documents(documents([]), VOCABULARY).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_plans_place_every_piece_once_in_few_sequences(seed):
    draw, capacity = random.Random(seed), 100
    counts = Counter(min(capacity, int(draw.expovariate(1 / draw.choice([10, 30, 60]))) + 1) for _ in range(draw.choice([1, 50, 3000])))
    fill, ranks = defaultdict(list), defaultdict(list)
    for slot in plan_sequences(counts, capacity):
        for i, rank in enumerate(range(slot.first, slot.last + 1)):
            ranks[slot.length].append(rank)
            fill[slot.sequence + i // slot.each].append((slot.offset + i % slot.each * slot.length, slot.length))
    assert {length: sorted(r) for length, r in ranks.items()} == {length: list(range(n)) for length, n in counts.items()}
    for places in fill.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(n for _, n in places) <= capacity
        assert sum(n > capacity // 3 for _, n in places) <= 2
    simple = []  # first fit in falling order
    for length in sorted(counts.elements(), reverse=True):
        at = next((i for i, used in enumerate(simple) if used + length <= capacity), None)
        if at is None:
            simple.append(length)
        else:
            simple[at] += length
    assert len(fill) <= len(simple) * 1.01 + 1
