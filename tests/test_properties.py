"""Set-based operators against straightforward versions of the same logic."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from layerline.operators.nearest import nearest_station
from layerline.operators.graph import connected_components
from layerline.operators.loads import consolidate_latest, merge_versioned, replay_versioned, upsert_versioned
from layerline.operators.sequences import asof_latest, with_previous


def test_replay_equals_run_by_run_upserts(spark):
    rng = random.Random(7)
    runs = [(f"r{i}", dt.datetime(2025, 1, 1) + dt.timedelta(days=i)) for i in range(6)]
    rows = []
    for run, ts in runs:
        for k in rng.sample(range(12), 7):
            rows.append((run, ts, f"k{k}", rng.choice([None, 1, 2, 3])))
    batches = spark.createDataFrame(rows, "execution_id string, run_ts timestamp_ntz, k string, v int")
    history = None
    for run, ts in runs:
        history = upsert_versioned(history, batches.where(F.col("execution_id") == run), ["k"], ["v"], ts)
    looped = sorted(tuple(r) for r in history.select("k", "v", "first_loaded_at", "last_updated_at", "version").collect())
    replayed = replay_versioned(batches, ["k"], ["v"], ["run_ts", "execution_id"])
    assert looped == sorted(tuple(r) for r in replayed.collect())
    first = replay_versioned(batches.where(F.col("run_ts") < runs[3][1]), ["k"], ["v"], ["run_ts", "execution_id"])
    rest = replay_versioned(batches.where(F.col("run_ts") >= runs[3][1]), ["k"], ["v"], ["run_ts", "execution_id"])
    merged = merge_versioned(first, rest, ["k"], ["v"])
    assert looped == sorted(tuple(r) for r in merged.collect())


def test_consolidation_is_incremental_and_order_free(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        rows.append((f"m{rng.randint(0, 5)}", rng.randint(0, 20), rng.choice([None, 1, 2, 3]),
                     dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randint(0, 5)), f"e{rng.randint(0, 3)}"))
    rows += rows[:20]  # exact repeats
    df = spark.createDataFrame(rows, "meter_serial string, t int, index_value bigint, extracted_at timestamp_ntz, "
                                     "execution_id string")
    keys, attrs = ["meter_serial", "t"], ["index_value"]
    full = consolidate_latest(df, keys, attrs, ["index_value"])
    part1 = consolidate_latest(df.where(F.col("t") % 2 == 0), keys, attrs, ["index_value"])
    as_rows = (part1.withColumnRenamed("updated_at", "extracted_at").withColumnRenamed("source_execution_id",
                                                                                      "execution_id")
               .withColumnRenamed("created_at", "_created"))
    again = consolidate_latest(df.withColumn("_created", F.col("extracted_at")).select(*as_rows.columns)
                               .unionByName(as_rows), keys, attrs, ["index_value"], created_col="_created")
    assert sorted(full.collect()) == sorted(again.collect())
    assert sorted(full.collect()) == sorted(consolidate_latest(df.repartition(7), keys, attrs, ["index_value"]).collect())


def _readings(rng, meters, n):
    out = set()
    while len(out) < n:
        m = rng.choice(meters)
        ts = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20))
        out.add((m, ts))
    return [(m, ts, rng.choice([None, rng.randint(0, 1000)])) for m, ts in sorted(out)]


def test_with_previous_matches_sorted_scan(spark):
    rng = random.Random(11)
    # one hot meter with most of the rows, spread over many days
    rows = _readings(rng, ["HOT"] * 8 + ["a", "b", "c"], 600)
    df = spark.createDataFrame(rows, "meter_serial string, timestamp_utc timestamp_ntz, index_value bigint")
    got = {(r.meter_serial, r.timestamp_utc): (r.previous_timestamp_utc, r.previous_index_value)
           for r in with_previous(df, ["meter_serial"], "timestamp_utc", ["index_value"]).collect()}
    expected = {}
    for m in {r[0] for r in rows}:
        seq = sorted(r for r in rows if r[0] == m)
        prev = (None, None)
        for _, ts, v in seq:
            expected[(m, ts)] = prev
            prev = (ts, v)
    assert got == expected


def test_asof_matches_brute_force(spark):
    rng = random.Random(5)
    right = _readings(rng, ["HOT"] * 5 + ["a", "b"], 400)
    left = [(m, ts + dt.timedelta(seconds=rng.choice([0, 30])), rng.randint(0, 9)) for m, ts, _ in rng.sample(right, 40)]
    left += [("a", dt.datetime(2024, 12, 1), 1), ("zzz", dt.datetime(2025, 1, 5), 2)]
    r_df = spark.createDataFrame(right, "meter_serial string, t_at timestamp_ntz, t_index bigint")
    l_df = spark.createDataFrame(left, "meter_serial string, read_at timestamp_ntz, m_index bigint")
    got = sorted(tuple(r) for r in asof_latest(l_df, r_df, ["meter_serial"], "read_at", "t_at", ["t_index"]).collect())
    expected = []
    for m, at, v in left:
        cands = [r for r in right if r[0] == m and r[1] <= at]
        best = max(cands, key=lambda r: r[1]) if cands else (None, None, None)
        expected.append((m, at, v, best[1], best[2]))
    assert got == sorted(expected)


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))


def test_nearest_station_matches_brute_force(spark):
    rng = random.Random(9)
    stations = [(i, rng.uniform(-89, 89), rng.uniform(-180, 180)) for i in range(60)]
    stations += [(100, 10.0, 179.9), (101, 10.0, -179.9), (102, 89.9, 0.0), (103, None, 5.0)]
    stations += [(200 + i, 45 + rng.uniform(-0.01, 0.01), 7 + rng.uniform(-0.01, 0.01)) for i in range(200)]  # a dense town
    stations += [(500, 45.0, 7.0), (499, 45.0, 7.0)]  # a tie
    points = [(f"p{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(40)]
    points += [("dateline", 10.0, -179.95), ("pole", 89.95, 120.0), ("town", 45.0, 7.0), ("near town", 45.2, 7.1)]
    st = spark.createDataFrame(stations, "station_id int, latitude double, longitude double")
    pts = spark.createDataFrame(points, "city string, latitude double, longitude double")
    got = {r.city: (r.station_id, round(r.distance_km, 6)) for r in nearest_station(pts, st).collect()}
    for name, lat, lon in points:
        best = min(((_haversine(lat, lon, s_lat, s_lon), sid) for sid, s_lat, s_lon in stations if s_lat is not None))
        assert got[name][0] == best[1], name
        assert abs(got[name][1] - best[0]) < 1e-6
    split = st.withColumn("half", F.col("station_id") % 2)
    halves = pts.withColumn("half", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))))  # no station is in half 2
    found = {(r.city, r.half): r.station_id for r in nearest_station(halves, split, within=["half"]).collect()}
    assert found == {(name, half): min((_haversine(lat, lon, s_lat, s_lon), sid) for sid, s_lat, s_lon in stations
                                       if s_lat is not None and sid % 2 == half)[1] for name, lat, lon in points for half in (0, 1)}


def test_connected_components_match_union_find(spark):
    rng = random.Random(1)
    nodes = [f"N{i:02d}" for i in range(40)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(30)] + [("N00", "UNKNOWN")]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    n_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    e_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(n_df, e_df).collect()}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(members) for members in groups.values() for n in members}
    assert got == expected
