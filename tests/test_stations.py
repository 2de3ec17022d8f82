"""Station queries over a few made-up calls, with the optimizer settings of a plain session."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from layerline.plans import joined_in_time, stations, time_series
from layerline.sources import api_calls as A

START = dt.datetime(2025, 6, 1)
CALLS = ("call_id long, execution_id string, feed string, called_at timestamp_ntz, status int, ok boolean, "
         "req_country string, req_city string, body string")


def air_quality(call_id, city, station, hours=0, run="run1", name=None, geo=(40.0, 3.0), aqi=10):
    at = START + dt.timedelta(hours=hours)
    body = {"status": "ok", "data": {"idx": station, "aqi": aqi, "city": {"name": name or f"Station {station}", "geo": geo}, "time": {"s": str(at)}}}
    return (call_id, run, "air_quality", START + dt.timedelta(seconds=call_id), 200, True, "AA", city, json.dumps(body))


def weather(call_id, city, latitude, longitude):
    body = {"latitude": latitude, "longitude": longitude, "current": {"time": "2025-06-01T00:00"}}
    return (call_id, "run1", "weather", START, 200, True, "AA", city, json.dumps(body))


@pytest.fixture
def landed(spark, tmp_path):
    """Writes calls as a landed table and returns its folder."""
    def land(calls):
        spark.createDataFrame(calls, CALLS).write.parquet(str(tmp_path / "api_calls.parquet"))
        return str(tmp_path)
    return land


@pytest.fixture
def plain_session(spark):
    """Turns constraint propagation on, as in a session without the library's settings."""
    def turn_on():
        spark.conf.set("spark.sql.constraintPropagation.enabled", "true")
    yield turn_on
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def assert_checks_stay_out_of_filters(df):
    """A filter that repeats the schema checks' expressions takes the optimizer of a plain session gigabytes."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "NOT_NULL" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "NOT_NULL" in line]


def joins(df):
    """The join nodes of a physical plan."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]


def test_stations_in_a_box_in_a_plain_session(spark, landed, plain_session):
    base = landed([air_quality(1, "A", 1), air_quality(2, "B", 2, geo=(60.0, 40.0)), air_quality(3, "C", 3, geo=(61.0, 3.0)),
                   air_quality(4, "D", None)])
    assert_checks_stay_out_of_filters(time_series.stations_in_bounds(spark, base))
    plain_session()
    assert sorted(r.station_id for r in time_series.stations_in_bounds(spark, base).collect()) == [1, 2]


def test_stations_by_name_in_a_plain_session(spark, landed, plain_session):
    base = landed([air_quality(1, "A", 1, name="Old CENTRO, A"), air_quality(2, "A", 1, hours=1, name="New Centro"),
                   air_quality(3, "B", 2, name="Centro"), air_quality(4, "B", 2, hours=1, name="Harbour")])
    assert_checks_stay_out_of_filters(time_series.search_stations(spark, base))
    plain_session()
    assert [tuple(r) for r in time_series.search_stations(spark, base).collect()] == [(1, "New Centro")]


def test_nearest_stations_by_month_in_a_plain_session(spark, landed, plain_session):
    base = landed([weather(1, "A", 40.0, 3.0), air_quality(2, "A", 1, geo=(40.0, 3.0)), air_quality(3, "B", 2, geo=(41.0, 3.0)),
                   air_quality(4, "B", 2, hours=24 * 31, geo=(41.0, 3.0))])
    for history in (time_series.load_weather(spark, base), time_series.load_air_quality(spark, base)):
        assert_checks_stay_out_of_filters(history)
    plain_session()
    found = joined_in_time.weather_station_distance(spark, base).orderBy("month").collect()
    assert [(r.city, r.month, r.station_id, r.previous_station_id, r.changed) for r in found] == [
        ("A", dt.date(2025, 6, 1), 1, None, False), ("A", dt.date(2025, 7, 1), 2, 1, True)]


def test_run_times_go_to_the_rows_of_the_last_run(spark, landed):
    base = landed([air_quality(1, "A", 1, hours=9), air_quality(2, "A", 1, hours=1, run="run0"), air_quality(3, "A", 1, hours=9, run="run2"),
                   air_quality(4, "B", 2, run="run0"), air_quality(5, "C", 3, hours=1, run="run0")])
    calls = time_series.calls(spark, base)
    with_times = joins(time_series.air_quality_loadable(calls).join(time_series.feed_run_times(calls, A.AIR_QUALITY), "execution_id"))
    assert len(with_times) == 1 and "BroadcastHashJoin" in with_times[0] and "BuildRight" in with_times[0]
    assert [(r.station_id, r.measured_at.hour) for r in time_series.latest_for_run(spark, base).collect()] == [(1, 1), (3, 1), (2, 0)]


def test_readings_keep_the_city_of_their_call(spark, landed):
    base = landed([air_quality(1, " Berga", 1, aqi=11), air_quality(2, "BERGA", 2, hours=1, aqi=12), air_quality(3, "Alt", 2, hours=1, aqi=13), air_quality(4, " ", 3, aqi=14)])
    found = stations.station_lookup(spark, base)
    assert not joins(found)
    assert sorted((r.lookup, r.value, r.station_id, r.aqi) for r in found.collect()) == [
        ("city", "berga", 2, 12), ("station", "1", 1, 11), ("station", "2", 2, 12), ("station", "3", 3, 14)]
