"""Runs are loaded once each, whatever stops or repeats a load, and a load writes only the parts it touches."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from layerline.operators.loads import upsert_versioned
from layerline.sources import api_calls as A

DAY = dt.datetime(2025, 6, 1)


def extracts(spark, rows):
    """Rows of a made-up backflow extract: meter, day of June, volume, run."""
    staged = [(serial, DAY.date() + dt.timedelta(days=day), None, volume, 1, f"run{run}", DAY + dt.timedelta(days=90 + run)) for serial, day, volume, run in rows]
    return spark.createDataFrame(staged, "meter_serial string, date date, last_index long, backflow_volume int, backflow_count int, "
                                         "execution_id string, extracted_at timestamp_ntz").withColumn("backflow_volume", F.col("backflow_volume").cast("decimal(15,3)"))


def counts(log):
    return {r.execution_id: (r.staged, r.rejected, r.staged_keys, r.inserted, r.total) for r in log.collect()}


def call(call_id, run, aqi=10, **data):
    body = {"idx": 7, "aqi": aqi, "city": {"name": "Somewhere", "geo": [1.0, 2.0]}, "iaqi": {}, "time": {"s": f"2025-06-01 {10 + run}:00:00"}} | data
    return (call_id, f"run{run}", A.AIR_QUALITY, DAY + dt.timedelta(hours=run, seconds=call_id), 200, True, "XX", "somewhere", json.dumps({"status": "ok", "data": body}))


def air_quality(spark, calls):
    rows = spark.createDataFrame(calls, "call_id long, execution_id string, feed string, called_at timestamp_ntz, status int, ok boolean, "
                                        "req_country string, req_city string, body string")
    return rows, rows.groupBy("execution_id").agg(F.min("called_at").alias("run_ts"))


def test_repeated_keys_are_refused_without_an_order(spark):
    batch = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("b", 3, 1)], "k string, v int, n int")
    with pytest.raises(Exception, match="Repeated key without an order"):
        upsert_versioned(None, batch, ["k"], ["v"], "2025-06-01").collect()
    found = upsert_versioned(None, batch, ["k"], ["v"], "2025-06-01", last_by=["n"])
    assert {r.k: r.v for r in found.collect()} == {"a": 2, "b": 3}
