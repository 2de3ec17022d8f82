"""Hard negatives equal those found by scoring every row, whatever the vectors."""

from __future__ import annotations

import math
import random

import numpy as np

from layerline.llm.negatives import mine_hard_negatives, spanning_tree

SCHEMA = "vec_id long, embedding array<double>, label int, id long, width string, components int"
LAST = (1, "x", 2)  # columns whose names might clash


def all_pairs(vectors, anchors, k=5):
    """Score every anchor with every row."""
    def whole(rows):
        return [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
                if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]

    found, stock = [], whole(vectors)
    for a, label, v in whole(anchors):
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in stock if i != a and len(w) == len(v))
        for place, (score, positive, _) in enumerate([x for x in scored if x[2] == label][:k], 1):
            near = [(i, -s) for s, i, other in scored if other != label and 80 * -score <= 100 * -s <= 100 * -score]
            found += [(a, positive, rank, i, -score, s, place) for rank, (i, s) in enumerate(near[:k], 1)]
    return sorted(found)


def mined(spark, vectors, anchors):
    return sorted(tuple(r) for r in mine_hard_negatives(spark.createDataFrame(vectors, SCHEMA), spark.createDataFrame(anchors, SCHEMA)).collect())


def test_equals_scoring_every_row(spark):
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + draw.gauss(0, 0.2) for x in centres[i % 4]], draw.randrange(3), *LAST) for i in range(600)]
    rows += [(1000 + i, list(rows[7][1]), i % 2, *LAST) for i in range(40)]  # ties
    rows += [(2000, None, 1, *LAST), (2001, [1.0] * 6, None, *LAST), (2002, [math.nan] * 6, 1, *LAST), (2003, [], 1, *LAST),
             (None, [1.0] * 6, 1, *LAST), (2004, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, *LAST), (2005, [0.0] * 6, 1, *LAST),
             (2006, [1.0, 2.0], 0, *LAST), (2007, [1.0, 2.0], 0, *LAST), (2008, [1.0, 1.9], 1, *LAST)]
    anchors = rows[::20] + rows[-10:]
    expected = all_pairs(rows, anchors)
    assert mined(spark, rows, anchors) == expected and len(expected) > 500
    assert {a for a, *_ in expected} >= {2006, 2007}


def test_scores_beyond_doubles_stay_exact(spark):
    big = 2.0**20
    rows = [(i, [big + i / 256, big], i % 2, *LAST) for i in range(30)]
    assert mined(spark, rows, rows[:3]) == all_pairs(rows, rows[:3])


def test_repeated_rows_and_empty_tables(spark):
    one = (1, [1.0, 0.0], 0, *LAST)
    rows = [one, one, (2, [1.0, 0.0], 0, *LAST), (3, [0.9, 0.0], 1, *LAST), (3, [0.9, 0.0], 1, *LAST)]
    assert [r[:4] for r in mined(spark, rows, [one, one])] == [(1, 2, 1, 3), (1, 2, 2, 3)]
    assert mined(spark, [], []) == mined(spark, rows, []) == mined(spark, [], rows) == []


def test_tree_reaches_every_point_with_parents_first():
    points = np.array([[0.0], [10.0], [1.0], [11.0], [2.0], [2.0]])
    tree = spanning_tree(points)
    seen = set()
    for point, parent, length in tree:
        assert parent in seen or parent < 0
        assert parent < 0 or length == abs(points[point][0] - points[parent][0])
        seen.add(point)
    assert seen == set(range(6)) and sum(length for *_, length in tree) == 11
