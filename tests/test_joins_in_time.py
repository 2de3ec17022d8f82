"""Joins over time equal plain searches, with one city and one meter that hold most rows."""

from __future__ import annotations

import datetime as dt
import random

from layerline.operators.sequences import asof_nearest
from layerline.plans import joined_in_time

START = dt.datetime(2025, 6, 1)


def test_nearest_row_on_either_side(spark):
    draw = random.Random(4)
    at = lambda days: START + dt.timedelta(minutes=draw.randrange(days * 1440))
    right = {(city, at(9)) for city, n in (("hot", 400), ("cold", 3), ("elsewhere", 5)) for _ in range(n)}
    left = [(i, draw.choice(["hot", "hot", "hot", "cold", "nowhere"]), at(30) - dt.timedelta(days=10)) for i in range(500)]
    left += [(600, None, START), (601, "hot", None), (602, "tie", START)]
    right |= {("tie", START - dt.timedelta(hours=30)), ("tie", START + dt.timedelta(hours=30))}
    found = asof_nearest(spark.createDataFrame(left, "i int, city string, t timestamp_ntz"),
                         spark.createDataFrame([(c, t, str(t)) for c, t in right], "city string, at timestamp_ntz, text string"),
                         ["city"], "t", "at", ["text"]).collect()
    assert len(found) == len(left)
    for row in found:
        own = [t for c, t in right if c == row.city] if row.t else []
        best = min(own, key=lambda t: (abs(t - row.t), t), default=None)
        assert (row["at"], row.text) == (best, str(best) if best else None)


def test_readings_are_billed_to_whoever_held_the_meter(spark):
    day = lambda n: START + dt.timedelta(days=n)
    masters = [("A", day(0), "x", " one "), ("A", day(0), None, "other"), ("A", day(10), "x", "one"), ("A", day(20), "x", "two"), ("A", day(30), "x", ""),
               ("A", day(40), "x", "one"), ("B", day(5), "x", "one"), ("C", day(5), "x", None), ("C", day(6), "x", "two")]
    readings = [("A", day(n / 10), n) for n in range(-20, 450)] + [("A", day(19.95), None), ("C", day(9), 5), ("C", day(12), 3)]
    periods = joined_in_time.account_periods(spark.createDataFrame(masters, "meter_serial string, extracted_at timestamp_ntz, raw_data string, account_ref string"))
    found = joined_in_time.consumption_per_period(periods, spark.createDataFrame(readings, "meter_serial string, timestamp_utc timestamp_ntz, index_value long"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("A", "one", day(0), day(20), -20, 200, 220),  # the first period takes the earliest readings too
        ("A", "two", day(20), day(30), 200, 300, 100),
        ("A", "one", day(40), None, 400, 449, 49),
        ("B", "one", day(5), None, None, None, None),
        ("C", "two", day(6), None, 5, 3, -2)], key=str)
