"""Mixes come near their targets, never read a source more than three times, and are split exactly."""

from __future__ import annotations

import re
from collections import defaultdict

from layerline.llm.mixing import mix_sources, mixed_documents, split_quotas, target_sizes


def reshared(sizes, weights):
    """Targets by sharing the excess again until no source is above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        rest = total - sum(3 * sizes[s] for s in full)
        target = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if target[s] > 3 * sizes[s]}
        if not above:
            return target | {s: 3.0 * sizes[s] for s in full}
        full |= above


def test_targets_share_the_excess_again(spark):
    sizes = {"a": 10, "b": 1000, "c": 40, "é": 7, "z": 0, None: 300}
    rows = target_sizes(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1)).collect()
    expected = reshared(sizes, (5, 2, 1))
    assert {r.source for r in rows} == set(sizes)
    assert all(abs(r.target - expected[r.source]) < 1e-6 for r in rows)


def split(spark, quotas, levels):
    """The quotas of each shard, after a test that every block of every source is dealt once."""
    parts = [(at, 0, quota) for at, quota in enumerate(quotas)]
    rows = split_quotas(spark.createDataFrame([(parts,)], "parts array<struct<at: int, first: long, quota: long>>"), levels).collect()
    assert sorted(r.shard for r in rows) == list(range(1 << levels))
    for at, quota in enumerate(quotas):
        dealt = sorted((p["first"], p.quota) for r in rows for p in r.parts if p["at"] == at)
        assert [first for first, _ in dealt] == [sum(n for _, n in dealt[:i]) for i in range(len(dealt))]
        assert sum(n for _, n in dealt) == quota and all(n > 0 for _, n in dealt)
    return [[sum(p.quota for p in r.parts if p["at"] == at) for at in range(len(quotas))] for r in rows]


def test_quotas_are_split_exactly_and_evenly(spark):
    shards = split(spark, [700, 3, 0, 41, 256], 3)
    sizes = [sum(shard) for shard in shards]
    assert max(sizes) - min(sizes) <= 1
    assert all(60 <= shard[0] <= 115 for shard in shards)  # 87.5 expected, standard deviation about 4.5


def test_a_billion_blocks_are_split_as_evenly(spark):
    shards = split(spark, [10**9, 1, 3 * 10**8, 2 * 10**5], 2)
    sizes = [sum(shard) for shard in shards]
    assert max(sizes) - min(sizes) <= 1
    for shard in shards:  # eight standard deviations
        assert abs(shard[0] - 10**9 / 4) < 8 * 6600 and abs(shard[3] - 2 * 10**5 / 4) < 8 * 194
    assert len({shard[0] for shard in shards}) == 4


def test_sources_come_near_their_targets(documents):
    rows = [(i, " ".join(["w"] * (i * 7 % 40)), None, "abc"[i % 3] if i % 10 else None) for i in range(3000)]
    rows += [(5000, None, None, "d"), (5001, "one two\tthree x", None, "e"), (1, rows[1][1], None, "b")]
    mix = mix_sources(documents(rows), shard_words=5000)
    first, again = mix.collect(), mix_sources(documents(rows), shard_words=5000).collect()
    assert len(first) == len(rows) and sorted(map(repr, first)) == sorted(map(repr, again))
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in first:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.row.text or "")) and len(r.shards) <= 3
        assert all(0 <= shard < 16 for shard in r.shards)
        sizes[r.row.source] += r["size"]
        taken[r.row.source] += r["size"] * len(r.shards)
        target[r.row.source] = r.target
    expected = reshared(sizes, (5, 2, 1))
    for source in sizes:
        assert abs(target[source] - expected[source]) < 1e-6
        assert abs(taken[source] - target[source]) <= 40
    drawn = mixed_documents(mix)
    assert drawn.columns == documents([]).columns and drawn.count() == sum(len(r.shards) for r in first)


def test_an_empty_table_gives_an_empty_mix(documents):
    assert mix_sources(documents([])).count() == 0
