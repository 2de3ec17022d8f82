"""Edge cases worked by hand, on small rows built by each test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from layerline.functions import json as J
from layerline.functions.numeric import mean_rounded_twice
from layerline.functions.text import trimmed
from layerline.operators import countries as C
from layerline.operators import meters as M
from layerline.operators.loads import append_counts, append_new, merge_counts, upsert_overwrite, upsert_versioned
from layerline.sources import api_calls as A
from layerline.sources import country_feed as CF

T0 = dt.datetime(2025, 6, 1, 12, 0)


def feed_rows(spark, records):
    """records: (slice, payload text) pairs -> a country_feed DataFrame of one run."""
    rows = [("run1", s, T0, i, p) for i, (s, p) in enumerate(records)]
    return spark.createDataFrame(rows, "execution_id string, slice string, fetched_at timestamp_ntz, "
                                       "record_no int, payload string")


def test_basic_defaults_and_null_name(spark):
    feed = feed_rows(spark, [
        ("basic", json.dumps({"cca2": "AA", "cca3": "AAA", "name": {"common": "A", "official": "A o"}})),
        ("basic", json.dumps({"cca2": "BB", "cca3": "BBB", "capital": [" Beta "]})),
        ("basic", json.dumps({"cca2": "CC", "cca3": "CCC", "name": None})),
        ("basic", json.dumps({"cca2": "DD", "cca3": "DDD", "capital": None, "population": None})),
    ])
    rows = {r.code_iso3: r for r in CF.flatten_country_basic(feed).collect()}
    assert set(rows) == {"AAA", "BBB", "DDD"}
    assert rows["AAA"].capital == [] and rows["AAA"].name_native == {}
    assert rows["BBB"].name_common is None and rows["BBB"].capital == [" Beta "]
    assert rows["DDD"].capital == [] and rows["DDD"].population is None
    reasons = {(r.record_no, r.reason) for r in CF.quarantine_country_records(feed).collect()}
    assert reasons == {(2, CF.NULL_NAME)}


def test_geo_short_latlng_and_rounding(spark):
    feed = feed_rows(spark, [
        ("geo", json.dumps({"cca3": "AAA", "latlng": []})),
        ("geo", json.dumps({"cca3": "BBB", "latlng": [1.5]})),
        ("geo", json.dumps({"cca3": "CCC", "latlng": [1.5, 2.5]})),
        ("geo", json.dumps({"cca3": "DDD", "latlng": [0.0000005, -0.0000005]})),
        ("geo", json.dumps({"cca3": "EEE", "latlng": None})),
    ])
    got = {r.code_iso3: (r.latitude, r.longitude) for r in CF.flatten_country_geo(feed).collect()}
    assert got["AAA"] == (None, None)
    assert got["BBB"] == (Decimal("1.5"), None)
    assert got["CCC"] == (Decimal("1.5"), Decimal("2.5"))
    assert got["DDD"] == (Decimal("0.000001"), Decimal("-0.000001"))
    assert "EEE" not in got


def test_payload_parsing_and_reasons(spark):
    feed = feed_rows(spark, [
        ("basic", '{"cca3": "ABC", "name": {"common": "Caf\\u00e9"}}'),
        ("basic", '{"cca3": "ABD", "name": {"common": "Café"}}'),
        ("basic", '{"cca3": "ABE", "name": {"comm'),
        ("basic", '[1, 2]'),
        ("geo", '{"cca3": 12, "latlng": [1, 2]}'),
        ("culture", '{"cca3": "ABF", "flags": null}'),
    ])
    parsed = {r.record_no: r for r in CF.read_country_payloads(feed).collect()}
    assert parsed[0].parsed and parsed[0].cca3 == "ABC"
    assert not parsed[2].parsed and parsed[2].cca3 is None and parsed[2].payload_text.endswith("comm")
    assert not parsed[3].parsed
    assert parsed[4].parsed and parsed[4].cca3 is None
    names = {r.code_iso3: r.name_common for r in CF.flatten_country_basic(feed).collect()}
    assert names["ABC"] == names["ABD"] == "Café"
    reasons = {r.record_no: r.reason for r in CF.quarantine_country_records(feed).collect()}
    assert reasons == {2: CF.UNPARSABLE, 3: CF.UNPARSABLE, 4: CF.NO_CODE, 5: CF.NULL_FLAGS}


def calls_rows(spark, bodies, feed="air_quality"):
    rows = [(i, "run1", feed, T0 + dt.timedelta(seconds=i), 1, "GET", "https://example.invalid/x", 200, True, 5,
             "XX", "city", None, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "call_id long, execution_id string, feed string, called_at timestamp_ntz, "
                                       "attempts int, method string, url string, status int, ok boolean, "
                                       "elapsed_ms long, req_country string, req_city string, req_lat double, "
                                       "req_lon double, body string")


def aq_body(**data):
    base = {"idx": 7, "aqi": 10, "city": {"name": "Somewhere", "geo": [1.0, 2.0]},
            "iaqi": {"t": {"v": 20.0}}, "time": {"s": "2025-06-01 10:00:00"}}
    base.update(data)
    return json.dumps({"status": "ok", "data": base})


def test_only_whole_json_texts_parse(spark):
    texts = ['{"a": 1}', ' {"a": 1} ', '{"a": 1} junk', '{"a": 1}, {"b": 2}', '{"a": 1}]', "", None, "null", '{"a": 1, "a": 2}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", J.parse(F.col("t")).cast("string").alias("v"))
    assert {r.i: r.v for r in rows.collect() if r.v is not None} == {0: '{"a":1}', 1: '{"a":1}'}


def test_white_space_is_trimmed(spark):
    row = spark.createDataFrame([("\t a b\r\n\u00a0",)], "t string").select(trimmed("t").alias("t")).first()
    assert row.t == "a b"


def test_culture_maps_tell_null_from_absent(spark):
    feed = feed_rows(spark, [("culture", '{"cca3": "AAA", "languages": null, "currencies": {"EUR": {"name": "Euro", "symbol": "€"}}}'),
                             ("culture", '{"cca3": "BBB", "languages": {"deu": "German"}}')])
    rows = {r.code_iso3: r for r in CF.flatten_country_culture(feed).collect()}
    assert rows["AAA"].languages is None and rows["BBB"].languages == {"deu": "German"}
    assert rows["AAA"].currencies["EUR"].name == "Euro" and rows["BBB"].currencies == {} and rows["BBB"].timezones == []


def test_valid_measurement_filter(spark):
    bodies = [aq_body(aqi="-"), json.dumps({"status": "error", "data": "Unknown station"}),
              aq_body(time={"tz": "+01:00"}), aq_body(aqi=0), aq_body(aqi=57.5)]
    got = {r.call_id: r.aqi for r in A.filter_valid_measurements(calls_rows(spark, bodies)).collect()}
    assert got == {3: 0, 4: 58}


def test_schema_violations(spark):
    bodies = [aq_body(iaqi={"t": {"v": 1000.0}}), aq_body(idx=None), aq_body(city={"name": "x" * 101}),
              aq_body(dominentpol="pm25-very-long"), aq_body()]
    got = {(r.call_id, r.column_name, r.rule) for r in A.conform_to_schema(calls_rows(spark, bodies)).collect()}
    assert got == {(0, "temperature", A.PRECISION), (1, "station_id", A.NOT_NULL), (2, "city_name", A.LENGTH),
                   (3, "dominant_pollutant", A.LENGTH)}


def versioned(spark, rows):
    return spark.createDataFrame(rows, "k string, v int, first_loaded_at timestamp_ntz, last_updated_at timestamp_ntz, "
                                       "version int")


def test_upsert_versioned_overwrites_with_null(spark):
    t1 = dt.datetime(2024, 1, 1)
    history = versioned(spark, [("A", 1, t1, t1, 1), ("B", 2, t1, t1, 1), ("D", 4, t1, t1, 1)])
    batch = spark.createDataFrame([("A", 1), ("B", None), ("C", 3)], "k string, v int")
    t2 = dt.datetime(2024, 2, 1)
    out = {r.k: (r.v, r.version, r.first_loaded_at, r.last_updated_at)
           for r in upsert_versioned(history, batch, ["k"], ["v"], t2).collect()}
    assert out == {"A": (1, 2, t1, t2), "B": (None, 2, t1, t2), "C": (3, 1, t2, t2), "D": (4, 1, t1, t1)}
    counts = merge_counts(history, batch, ["k"]).collect()[0]
    assert (counts.inserted, counts.updated, counts.total) == (1, 2, 4)


def test_append_new_and_counts(spark):
    history = spark.createDataFrame([("k1", 10, 0)], "k string, v int, o int")
    batch = spark.createDataFrame([("k1", 99, 1), ("k2", 20, 2), ("k2", 21, 3)], "k string, v int, o int")
    new = append_new(history, batch, ["k"], ["o"])
    assert {(r.k, r.v) for r in new.collect()} == {("k2", 20)}
    counts = append_counts(history, batch, ["k"]).collect()[0]
    assert (counts.staged, counts.inserted, counts.duplicates) == (3, 1, 2)


def test_upsert_overwrite_is_idempotent(spark):
    history = spark.createDataFrame([("k1", 10, 0), ("k3", 30, 0)], "k string, v int, o int")
    batch = spark.createDataFrame([("k1", 99, 1), ("k2", 5, 1)], "k string, v int, o int")
    once = upsert_overwrite(history, batch, ["k"], ["o"])
    twice = upsert_overwrite(once, batch, ["k"], ["o"])
    assert {(r.k, r.v) for r in once.collect()} == {("k1", 99), ("k2", 5), ("k3", 30)}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_region_statistics_mean_counts_nulls(spark):
    history = spark.createDataFrame(
        [("Europe", 10, Decimal("1.00"), True, True, None), ("Europe", None, None, False, None, True),
         ("europe", 1, Decimal("2.50"), None, False, True)],
        "region string, population bigint, area decimal(15,2), landlocked boolean, independent boolean, "
        "un_member boolean")
    rows = {r.region: r for r in C.region_stats(history).collect()}
    eu = rows["europe"]
    assert (eu.total_countries, eu.total_population, eu.avg_population) == (3, 11, 4)
    assert eu.total_area == Decimal("3.50") and (eu.landlocked_count, eu.independent_count, eu.un_member_count) == (1, 1, 2)
    assert rows["asia"].total_countries == 0 and rows["asia"].avg_population == 0


def test_mean_rounds_twice(spark):
    df = spark.createDataFrame([(2496, 1000), (2495, 1000), (-2496, 1000), (5, 2), (0, 0)], "t bigint, n bigint")
    got = [r[0] for r in df.select(mean_rounded_twice(F.col("t"), F.col("n"))).collect()]
    assert got == [3, 3, -3, 3, 0]


def test_daily_consumption_and_severity(spark):
    readings = spark.createDataFrame(
        [("M1", dt.datetime(2024, 1, 1, 1), 100), ("M1", dt.datetime(2024, 1, 1, 2), 130),
         ("M1", dt.datetime(2024, 1, 1, 3), 5), ("M1", dt.datetime(2024, 1, 1, 4), None),
         ("M2", dt.datetime(2024, 1, 1, 1), 7)], "meter_serial string, timestamp_utc timestamp_ntz, index_value bigint")
    got = {r.meter_serial: (r.num_lecturas, r.consumo_dia) for r in M.daily_consumption(readings).collect()}
    assert got == {"M1": (4, 125), "M2": (1, 0)}
    volumes = ["0", "0.001", "10", "10.001", "100", "100.001"]
    bf = spark.createDataFrame([("M", dt.date(2024, 1, i + 1), 1, Decimal(v), 1) for i, v in enumerate(volumes)],
                               "meter_serial string, date date, last_index bigint, backflow_volume decimal(15,3), "
                               "backflow_count int")
    labels = {str(r.backflow_volume): r.severidad for r in M.with_severity(bf).collect()}
    assert labels == {"0.001": "BAJO", "10.000": "BAJO", "10.001": "ALTO", "100.000": "ALTO", "100.001": "CRÍTICO"}


def test_recent_backflow_window(spark):
    bf = spark.createDataFrame([("M", dt.date(2024, 1, 23), Decimal("1"), 1), ("M", dt.date(2024, 1, 24), Decimal("2"), 2),
                                ("M", dt.date(2024, 2, 1), Decimal("3"), None)],
                               "meter_serial string, date date, backflow_volume decimal(15,3), backflow_count int")
    r = M.recent_backflow(bf, "2024-01-31", 7).collect()[0]
    assert (r.dias_con_backflow, r.backflow_total, r.eventos_total, r.ultima_fecha) == (2, Decimal("5"), 2,
                                                                                          dt.date(2024, 2, 1))


def test_staging_drift_only_changed(spark):
    staging = spark.createDataFrame([("A", "a", 1), ("B", "b", None), ("C", "c", 3), ("D", "d", 4)],
                                    "code_iso3 string, name_common string, population bigint")
    history = spark.createDataFrame([("A", "a", 1), ("B", "b", 2), ("D", "d", 5)],
                                    "code_iso3 string, name_common string, population bigint")
    got = [(r.code_iso3, r.staging_population, r.history_population, r.status)
           for r in C.staging_drift(staging, history).collect()]
    assert got == [("D", 4, 5, "CHANGED")]


def test_capital_lookup_keys(spark):
    history = spark.createDataFrame([([" Alpha ", "Beta"], "AA"), ([], "BB"), (["  "], "CC"), (["Gamma"], None),
                                     (["ALPHA"], "AA")], "capital array<string>, code_iso2 string")
    assert sorted(tuple(r) for r in C.capital_lookup_keys(history).collect()) == [("alpha", "AA")]


def test_select_country_fields_keeps_declared_fields(spark):
    feed = feed_rows(spark, [
        ("culture", json.dumps({"cca2": "AA", "cca3": "AAA", "flags": {"svg": "s"}, "independent": True})),
        ("region:asia", json.dumps({"cca3": "BBB", "latlng": None, "population": 5})),
        ("basic", "{not json"),
    ])
    rows = {r.record_no: r for r in CF.select_country_fields(feed).collect()}
    assert set(rows) == {0, 1}
    assert rows[0].request == "/all?fields=cca2,cca3,languages,currencies,timezones,flags"
    assert json.loads(rows[0].selected) == {"cca2": "AA", "cca3": "AAA", "flags": {"svg": "s"}}
    assert rows[0].extra == ["independent"]
    assert rows[1].request.startswith("/region/asia?fields=cca2,cca3,name")
    assert json.loads(rows[1].selected) == {"cca3": "BBB", "latlng": None, "population": 5} and rows[1].extra == []


def test_fetch_retries_with_fake_transport_and_sleep(spark):
    from layerline.sources.fetch import RetryPolicy, fetch_responses

    # made-up endpoints for the test; the fake transport answers from a script per URL
    script = {"http://svc.invalid/a": [503, 429, 200], "http://svc.invalid/b": [404],
              "http://svc.invalid/c": ["timeout", "timeout", "timeout"]}

    def factory():
        state = {url: list(steps) for url, steps in script.items()}

        def send(method, url, timeout):
            step = state[url].pop(0)
            if step == "timeout":
                raise TimeoutError("timed out")
            return step, '{"ok": true}' if step == 200 else None

        return send

    requests = spark.createDataFrame([("a", "GET", "http://svc.invalid/a"), ("b", "GET", "http://svc.invalid/b"),
                                      ("c", "GET", "http://svc.invalid/c")], "name string, method string, url string")
    rows = {r.name: r for r in fetch_responses(requests, factory, RetryPolicy(), sleep=lambda s: None).collect()}
    assert (rows["a"].attempts, rows["a"].status, rows["a"].ok, rows["a"].body) == (3, 200, True, '{"ok": true}')
    assert (rows["b"].attempts, rows["b"].status, rows["b"].ok) == (1, 404, False)
    assert (rows["c"].attempts, rows["c"].status, rows["c"].ok) == (3, 0, False)
    assert rows["c"].error.startswith("TimeoutError")


def test_retry_waits_follow_the_policy():
    from layerline.sources.fetch import RetryPolicy, _call

    waits = []
    outcomes = iter([503, 429, 200])
    tries, status, _, _, _ = _call(lambda m, u, t: (next(outcomes), None), "GET", "u", RetryPolicy(), waits.append)
    assert (tries, status, waits) == (3, 200, [2.0, 4.0])
