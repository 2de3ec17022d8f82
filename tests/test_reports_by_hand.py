"""Reports whose results are worked out by hand or counted exactly."""

from __future__ import annotations

import datetime as dt
import json
from layerline.operators import countries as C
from layerline.operators import meters as M
from layerline.sources import country_feed as CF

DAY = dt.datetime(2025, 6, 1)


def test_joined_slices_equal_the_full_record(spark):
    record = {"cca2": "AA", "cca3": "AAA", "ccn3": "001", "name": {"common": "Aland", "official": "The Aland", "nativeName": {"x": {"official": "o", "common": "c"}}},
              "capital": ["Aville"], "region": "Europe", "subregion": "North", "area": 12.345, "population": 7, "latlng": [1.5, -2.5], "landlocked": False,
              "borders": ["BBB"], "languages": {"x": "Xish"}, "currencies": {"XXX": {"name": "Ex", "symbol": "x"}}, "timezones": ["UTC"], "flag": "f",
              "flags": {"svg": "u"}, "independent": True, "unMember": False}
    only_basic = record | {"cca3": "CCC"}
    rows = [("run1", s, DAY, i, json.dumps(r)) for s in ("basic", "geo", "culture", "full") for i, r in enumerate([record | {"population": 6}, record])]
    rows.append(("run1", "basic", DAY, 9, json.dumps(only_basic)))
    feed = spark.createDataFrame(rows, "execution_id string, slice string, fetched_at timestamp_ntz, record_no int, payload string")
    joined = C.combine_country_slices(CF.flatten_country_basic(feed), CF.flatten_country_geo(feed), CF.flatten_country_culture(feed)).collect()
    full = C.latest_record_per_code(CF.flatten_country_full(feed)).select("execution_id", *CF.COUNTRY_ATTRIBUTES).collect()
    assert joined == full and len(full) == 1
    row = full[0]
    assert (row.population, float(row.area), float(row.longitude), row.borders, row.currencies["XXX"].symbol, row.un_member) == (7, 12.35, -2.5, ["BBB"], "x", False)


def test_validity_intervals_and_the_state_at_a_time(spark):
    at = lambda n: DAY + dt.timedelta(days=n)
    runs = [("r0", at(0), "A", 1, {"x": 1, "y": 2}), ("r1", at(1), "A", 1, {"y": 2, "x": 1}), ("r2", at(2), "A", None, {"x": 1, "y": 2}),
            ("r3", at(3), "A", None, {"x": 1, "y": 2}), ("r4", at(4), "A", 1, {"x": 1, "y": 2}), ("r1", at(1), "B", 5, None)]
    joined = spark.createDataFrame(runs, "execution_id string, run_ts timestamp_ntz, code string, population int, names map<string,int>")
    history = C.scd2_history(joined, ["code"], ["code", "population", "names"])
    assert sorted((r.code, r.population, r.valid_from, r.valid_to, r.is_current) for r in history.collect() if r.code == "A" and r.population) == [
        ("A", 1, at(0), at(2), False), ("A", 1, at(4), None, True)]
    assert history.count() == 4
    state = lambda n: {r.code: r.population for r in C.as_of(history, str(at(n))).collect()}
    assert state(0) == {"A": 1} and state(2) == {"A": None, "B": 5} and state(9) == {"A": 1, "B": 5} and state(-1) == {}


def test_unusual_meter_days(spark):
    days = [("A", DAY.date() + dt.timedelta(days=n), 10 + n % 3) for n in range(30)] + [("A", DAY.date() + dt.timedelta(days=40), 500)]
    days += [("B", DAY.date() + dt.timedelta(days=n), 10 + n % 3) for n in range(30)]
    daily = spark.createDataFrame(days, "meter_serial string, fecha date, consumo_dia long")
    backflow = spark.createDataFrame([("B", DAY.date(), 10.001), ("B", DAY.date() + dt.timedelta(days=1), 10.0)], "meter_serial string, date date, backflow_volume double")
    found = {(r.meter_serial, r.fecha.day, r.kind, r.value) for r in M.consumption_anomalies(daily, backflow).collect()}
    assert found == {("A", 11, "HIGH_CONSUMPTION", 500.0), ("B", 1, "REVERSE_FLOW", 10.001)}
