"""Ranked search equals scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from layerline.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def every_score(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs if doc_id is not None]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding, wanted, found = Counter(t for _, c in counts for t in c), {}, []
    for item_id, text in items:
        if item_id is not None:
            wanted.setdefault(item_id, set()).update(terms(text))
    for item_id, own in wanted.items():
        scored = []
        for doc_id, c in counts:
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * sum(c.values()) * n // total))) for t in own & c.keys())
            if score > 0:
                scored.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("postings, letters", [(4_000_000, 4_000_000), (200, 60)])
def test_equals_scoring_every_document(spark, documents, monkeypatch, postings, letters):
    monkeypatch.setattr(lexical, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(lexical, "CHUNK_LETTERS", letters)
    draw = random.Random(9)
    words = [f"w{int(draw.expovariate(0.05))}" for _ in range(400)]
    docs = [(i, " ".join(draw.choices(words, k=draw.randrange(60))), "en", "s") for i in range(500)]
    docs += [(900 - i, docs[3][1], "en", "s") for i in range(100)]  # copies, so ties
    docs += [(1000, None, None, None), (1001, "", None, None), (1002, "Été W1-w2_W3 ß東京", None, None), (1003, "w5 " * 30_000, None, None),
             (None, "w1 w2", None, None), docs[8], docs[8]]
    items = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 12)))) for i in range(20)]
    items += [(50, docs[3][1]), (51, None), (52, "nowhere"), (53, "été 東京 ß東京"), (54, "w1"), (54, "W2, w3!"), (None, "w1")]
    found = lexical.rank_documents(documents(docs), spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(tuple(r) for r in found.collect()) == every_score(docs, items, 7)


def test_empty_tables_rank_nothing(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical.rank_documents(documents([]), items).count() == 0
    assert lexical.rank_documents(documents([(1, "a b", None, None)]), items.limit(0)).count() == 0


def test_search_leaves_hopeless_ranges_alone(monkeypatch):
    """The best documents are found without going down to every document."""
    monkeypatch.setattr(lexical, "RANGES_AT_ONCE", 4)
    ids, term = np.arange(4096), np.zeros(4096, np.int64)
    impact = np.where(ids // 64 == 20, 1000, 1) + ids % 3
    grid = lexical.ImpactGrid(ids, term, ids, impact)
    seen = []
    grid.highest = type("Seen", (), {"__getitem__": lambda _, at, all_=grid.highest: (seen.append(at.size), all_[at])[1]})()
    best = grid.search(np.array([0]), np.array([2]), 3)
    assert best.ids.tolist() == [1280 + i for i in range(64) if (1280 + i) % 3 == 2][:3] and sum(seen) < 500
