"""Language bundles equal sums over single trigrams and need little memory for any script."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from layerline.llm import language


def plain_bundle(text):
    """Add up the vector of every letter with its neighbours, one at a time."""
    classes = [int(c) for c in language._letter_classes()[[ord(c) for c in f" {text.lower()} "]]]
    first, second, third = language._letter_vectors()
    total = np.zeros(language.DIMENSIONS)
    for a, b, c in zip(classes, classes[1:], classes[2:]):
        if b:
            total += first[a].astype(int) * second[b] * third[c]
    return total


def test_bundles_equal_sums_over_single_trigrams(monkeypatch):
    texts = ["Two words", "", None, "a", "...", "Ünï çödé 東京都", "the the the"]
    expected = np.array([plain_bundle(t or "") for t in texts])
    for cells in (language.TABLE_CELLS, 10):  # the second halves the texts again and again
        monkeypatch.setattr(language, "TABLE_CELLS", cells)
        bundles, letters = language.bundle_texts(texts)
        assert (bundles == expected).all() and letters.tolist() == [8, 0, 0, 1, 0, 10, 9]


def test_many_short_texts_of_many_letters_need_little_memory():
    draw = random.Random(3)
    texts = ["".join(chr(draw.randrange(0x4E00, 0x9FA0)) for _ in range(33)) for _ in range(10_000)]  # made-up texts
    language.bundle_texts(texts[:2])
    tracemalloc.start()
    language.bundle_texts(texts)
    language.bundle_texts(["".join(texts)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6


def test_rows_keep_their_columns(spark, documents):
    rows = [(1, "the house and the garden", "en", "a"), (None, "das Haus und der Garten", "de", "a"),
            (None, "the garden and the house", "en", "b"), (4, None, "en", None)]
    table = documents(rows)
    profiles = language.learn_profiles(table)
    found = language.identify_languages(table, profiles, whole_rows=True)
    assert found.select("row.*").columns == table.columns
    assert [(r.row.text, r.lang_pred) for r in found.collect()] == [(t, lang if t else "und") for _, t, lang, _ in rows]
    assert language.identify_languages(table, profiles).columns == ["doc_id", "lang_pred", "score"]
