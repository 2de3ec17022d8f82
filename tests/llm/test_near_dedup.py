"""Near-duplicate groups equal those of all pairs compared in full."""

from __future__ import annotations

import random

import numpy as np

from layerline.llm.near_dedup import REGISTERS, estimated_similarity, near_duplicate_groups, registers_of, shingle_sets, word_hashes
from layerline.operators.graph import connected_components
from tests.llm.conftest import WORDS


def plain_shingles(text, n):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_groups(texts, n, percent):
    sets, group = {i: plain_shingles(t, n) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def edited(draw, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[draw.randrange(len(words))] = draw.choice(WORDS) + str(draw.randrange(99))
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(documents):
    draw, texts = random.Random(3), {}
    for _ in range(25):
        base = " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(draw.choice([3, 5, 9, 40, 150, 400])))
        for _ in range(draw.choice([1, 2, 12])):
            texts[len(texts)] = edited(draw, base, draw.randrange(0, 1 + len(base) // 150))
    common = " ".join(WORDS)  # a passage that many different texts share
    for i in range(40):
        texts[len(texts)] = f"{common} " + " ".join(f"{w}{i}" for w in WORDS[: 3 + i % 9])
    chain = [f"w{i}" for i in range(60)]  # each like the next, the ends unlike
    for i in range(15):
        texts[len(texts)] = " ".join(chain[i * 2:] + [f"x{j}" for j in range(i * 2)])
    odd = ["", None, " \n\t", "one", "ONE", "one two", "É é", "é é", "a\x1cb c", "tail\vend x y z", "word " * 30000]
    texts |= {len(texts) + i: t for i, t in enumerate(odd)}
    rows = [(i, t, None, None) for i, t in texts.items()] + [(5, texts[5], "again", None), (None, texts[1], None, None)]
    for words, percent in ((4, 80), (5, 80)):
        found = near_duplicate_groups(documents(rows), words, percent).collect()
        assert len(found) == len(rows)
        expected = plain_groups(texts, words, percent)
        for row in found:
            if row.doc_id is None:
                assert row.component_id is None and row.kept
            else:
                assert (row.n_shingles, row.component_id) == expected[row.doc_id], (row, expected[row.doc_id])
                assert row.kept == (row.doc_id == row.component_id)


def test_an_empty_table_has_no_groups(documents):
    assert near_duplicate_groups(documents([])).count() == 0


def test_words_hash_alike_in_any_block(monkeypatch):
    data = np.frombuffer(b"  one two  three one\ttwo" * 9, np.uint8)
    whole, begins = word_hashes(data)
    monkeypatch.setattr("layerline.llm.near_dedup.BLOCK", 7)
    parts, _ = word_hashes(data)
    assert (whole == parts).all() and whole[0] == whole[3] and len(set(whole.tolist())) == 3 and begins[0] == 2


def test_estimates_are_close_to_the_similarity():
    draw = np.random.default_rng(5)
    for shared, own in ((400, 50), (100, 100), (0, 300), (5000, 700)):
        both = draw.integers(0, 2**63, shared, np.uint64)
        sets = [np.concatenate([both, draw.integers(0, 2**63, own, np.uint64)]) * np.uint64(2) for _ in range(2)]
        first, second = (np.frombuffer(registers_of(s), "<u2").reshape(1, REGISTERS) for s in sets)
        size = np.array([shared + own])
        assert abs(estimated_similarity(first, second, size, size)[0] - shared / (shared + 2 * own)) < 0.17


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1001 + i) for i in range(300)] + [(7, 7), (5, 99999), (None, 3)]
    nodes = [(i,) for i in range(202)] + [(1000 + i,) for i in range(302)] + [(1,)]
    found = dict(connected_components(spark.createDataFrame(nodes, "node long"), spark.createDataFrame(edges, "src long, dst long")).collect())
    assert found == {i: 0 for i in range(201)} | {201: 201} | {1000 + i: 1000 for i in range(301)} | {1301: 1301}


def test_shingles_of_short_texts_are_their_whole_sequence():
    a, b, c, d = shingle_sets(["x y", "X\ty", "x y z w v", None], 4)
    assert a.tolist() == b.tolist() and len(a) == 1 and len(c) == 2 and len(d) == 0
