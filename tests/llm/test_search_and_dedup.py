"""Top-k search, exact deduplication and line deduplication against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from layerline.llm import topk
from layerline.llm.exact_dedup import FuseFilter, mark_duplicates, match_batch, take_snapshot
from layerline.llm.line_dedup import REACH, Passages, remove_repeated_lines, shortest_passages
from layerline.llm.topk import search_top_k
from tests.llm.conftest import WORDS


@pytest.mark.parametrize("block_rows", [100, 40_000])
def test_search_equals_sorting_all_scores(spark, monkeypatch, block_rows):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in draw.normal(0, 0.2, 8)]) for i in range(-20, 300)]
    vectors += [(400 + i, [0.25] * 8) for i in range(70)]  # many ties
    vectors += [(500, None), (501, [1.0, None] + [0.0] * 6), (502, [math.nan] * 8), (503, [math.inf] * 8), (504, []), (505, [3.0, 1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in search_top_k(table, table.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.rank, row.vec_id, row.score))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors[:390]}
    for query in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert found.pop(query) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert not found


def test_large_components_take_part(spark):
    draw = np.random.default_rng(3)
    vectors = {i: [float(x) for x in draw.normal(0, 0.2, 4)] for i in range(40)}
    vectors |= {40: [524_288.0, 0.0, 0.1, 0.0], 41: [-3e13, 2e13, 0.0, 1.0], 42: [0.0, 3e13, -3.6e13, 0.0]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in search_top_k(table, table.where("vec_id in (1, 2, 40)"), 5).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    for query in (1, 2, 40):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert found[query] == [(i, -s) for s, i in scores[:5]]


@pytest.mark.parametrize("large", [1e10, 1e300])
def test_scores_beyond_a_long_fail(spark, large):
    table = spark.createDataFrame([(1, [large]), (2, [large])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="can't fit a long"):
        search_top_k(table, table).collect()


def test_search_in_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert search_top_k(table, table).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 50, 5000])
def test_filters_hold_all_their_keys_and_few_others(n):
    draw = np.random.default_rng(n)
    keys, others = draw.integers(0, 2**63, n, np.uint64), draw.integers(0, 2**63, 20_000, np.uint64)
    made = FuseFilter.build(np.concatenate([keys, keys[:1]]))
    assert made.holds(keys).all() and made.holds(others).mean() < 0.01
    assert len(made.prints) < 1.6 * n + 40


def test_equal_texts_are_found_in_snapshot_and_batch(documents):
    draw = random.Random(2)
    rows = [(i, draw.choice(["", None, "a", "A", "a ", "é", "é", f"text {i}", f"text {i % 40}"]), None, None) for i in range(300)]
    rows += [(None, "a", None, None), (None, "alone", None, None)]
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(-1 if doc_id is None else doc_id)
    for cut in (0, 150, 300):
        old, new = documents([r for r in rows if r[0] is not None and r[0] < cut]), documents([r for r in rows if r[0] is None or r[0] >= cut])
        table = documents(rows)
        found = mark_duplicates(table, match_batch(new, take_snapshot(old))).collect()
        by_id = {r.doc_id: r for r in found}
        assert len(found) == len(rows)
        for doc_id, text, *_ in rows[:300]:
            ids = groups[text or ""]
            row = by_id[doc_id]
            assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), doc_id == max(ids))
            assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def line(draw, words):
    return " ".join(draw.choice(WORDS) + str(draw.randrange(999)) for _ in range(words))


def test_passages_are_cut_alike_and_covered_whole():
    draw = random.Random(4)
    passage = [line(draw, draw.choice([1, 6, 30, 50])) for _ in range(40)]
    cuts = []
    for _ in range(5):
        before = [line(draw, 5) for _ in range(draw.randrange(1, 9))]
        lines = [*before, *passage, *[line(draw, 5) for _ in range(4)]]
        spans = shortest_passages(lines)
        assert {i for a, b in spans for i in range(a, b)} == set(range(len(lines)))
        cuts.append({tuple(lines[a:b]) for a, b in spans})
    assert {x for cut in set.intersection(*cuts) for x in cut} == set(passage)


def test_shared_passages_hold_common_chunks_that_reach_all_their_lines():
    draw = random.Random(14)
    for _ in range(400):
        passage = [line(draw, draw.choice([1, 2, 3, 8, 15, 30, 45])) for _ in range(draw.randrange(2, 8))]
        if sum(len(x.split()) for x in passage) < REACH:
            continue
        texts = [Passages("\n".join([line(draw, draw.randrange(1, 20)) for _ in range(draw.randrange(6))] + passage
                                    + [line(draw, draw.randrange(1, 20)) for _ in range(draw.randrange(6))])) for _ in range(2)]
        common = set.intersection(*[{text.digests[n] for n in text.chunks()} for text in texts])
        for text in texts:
            assert {x for n in text.around(common) for x in text.lines[slice(*text.spans[n])]} >= set(passage)


def test_removal_equals_comparing_all_runs_of_lines(documents):
    draw = random.Random(15)
    stock = [line(draw, draw.choice([4, 9, 14, 22, 41])) for _ in range(40)]
    texts = {}
    for i in range(40):
        lines = []
        for _ in range(6):
            start = draw.randrange(36)
            lines += [*stock[start:start + draw.randrange(2, 5)], line(draw, 12)]
        texts[i] = lines
    runs = lambda lines: {(a, b): tuple(lines[a:b]) for a in range(len(lines)) for b in range(a + 1, min(a + 5, len(lines) + 1))}
    large = lambda run: (words := sum(len(x.split()) for x in run)) >= 40 or len(run) > 1 and words >= REACH
    seen, expected = set(), {}
    for i, lines in texts.items():
        own, gone = {}, set()
        for (a, b), run in sorted(runs(lines).items()):
            if large(run) and (run in seen or own.setdefault(run, b) <= a):
                gone |= set(range(a, b))
        seen |= set(runs(lines).values())
        expected[i] = gone
    for row in remove_repeated_lines(documents([(i, "\n".join(lines), None, None) for i, lines in texts.items()])).collect():
        kept, lines = row.text.split("\n"), texts[row.doc_id]
        fresh = [x for x in lines if x not in stock]
        assert [x for x in kept if x not in stock] == fresh  # what stands nowhere else stays
        must_go = {lines[n] for n in expected[row.doc_id]} - {lines[n] for n in range(len(lines)) if n not in expected[row.doc_id]}
        assert not must_go & set(kept)


def test_rows_of_one_id_keep_their_own_texts_apart(documents):
    draw = random.Random(16)
    shared, own = [line(draw, 12) for _ in range(4)], [line(draw, 9) for _ in range(8)]
    rows = [(1, "\n".join(shared), None, None), (2, "\n".join([own[0], *shared]), None, None), (2, "\n".join(own[1:]), None, None)]
    assert sorted(r.text for r in remove_repeated_lines(documents(rows)).collect()) == sorted([rows[0][1], own[0], rows[2][1]])


def test_short_passages_go_whole_from_all_but_the_first_document(documents):
    draw = random.Random(7)
    shared = []
    for n in range(60):
        lines = draw.randrange(2, 7)
        shared.append([line(draw, 51 // lines + 1) for _ in range(lines)])
    own = {i: [line(draw, 9) for _ in range(61)] for i in range(3)}
    rows = []
    for i in own:
        draw.shuffle(shared)
        rows.append((i, "\n".join(x for n in range(60) for x in [own[i][n], *shared[n]]) + "\n" + own[i][60], None, None))
    found = {r.doc_id: r.text for r in remove_repeated_lines(documents(rows)).collect()}
    assert found == {0: rows[0][1], 1: "\n".join(own[1]), 2: "\n".join(own[2])}


def test_passages_repeated_within_a_text_stay_once(documents):
    draw = random.Random(9)
    passage, own = [line(draw, 12) for _ in range(4)], [line(draw, 9) for _ in range(3)]
    text = "\n".join([own[0], *passage, own[1], *passage, own[2]])
    assert remove_repeated_lines(documents([(1, text, None, None)])).first().text == "\n".join([own[0], *passage, *own[1:]])


def test_copies_of_equal_lines_become_empty(documents):
    text = "\n".join(["one two three four five six"] * 3)
    found = {r.doc_id: r.text for r in remove_repeated_lines(documents([(1, text, None, None), (2, text, None, None)])).collect()}
    assert found[2] == "" and found[1]


def test_repeated_passages_stay_once(documents):
    draw = random.Random(5)
    passage = [line(draw, 8) for _ in range(30)]
    long_line, short = line(draw, 60), "See also"
    own = {i: [line(draw, 9) for _ in range(3)] for i in range(12)}
    texts = {i: "\n".join([own[i][0], short, *passage, own[i][1], long_line, own[i][2]]) for i in range(12)}
    rows = [(i, t, "en", "s") for i, t in texts.items()]
    rows += [(100, None, None, None), (101, "", None, None), (102, "\n\n", None, None), (None, texts[3], None, None), (103, long_line, None, None), (0, texts[0], "en", "s")]
    result = remove_repeated_lines(documents(rows))
    assert result.columns == documents([]).columns
    found = defaultdict(list)
    for row in result.collect():
        found[row.doc_id].append(row.text)
        assert (row.id, row.row, row.kept, row.chunk) == ("x", 1, "y", 2)
    assert found[0] == [texts[0]] * 2 and found[None] == [texts[3]]
    assert found[100] == [None] and found[101] == [""] and found[102] == ["\n\n"] and found[103] == [""]
    for i in range(1, 12):
        kept = found[i][0].split("\n")
        assert long_line not in kept and short in kept and set(own[i]) <= set(kept)
        assert not set(passage) & set(kept)
    assert remove_repeated_lines(documents([])).count() == 0
