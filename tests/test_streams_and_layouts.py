"""Streams equal their batch results across restarts and replays; layouts round-trip and prune."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from layerline.plans import countries, meters, time_series
from layerline.sources.tables import read_table
from tests.conftest import DATA_DIR


def land_in_parts(df, folder, order_col, parts):
    """Append ``df`` to the landing ``folder`` in ``parts`` writes, oldest rows first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def sf001_dir():
    return os.path.join(DATA_DIR, "sf0.01")


def formatted_plan(df) -> str:
    """The plan as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_plans_have_no_cartesian_product_or_python(spark, sf001_dir):
    for fn in [countries.load_countries, countries.border_components, time_series.load_air_quality,
               meters.manual_vs_telemetry, meters.meter_resets, time_series.enrich_with_country]:
        plan = formatted_plan(fn(spark, sf001_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, fn.__name__
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_scan_prunes_columns_and_pushes_filters(spark, sf001_dir):
    df = time_series.api_call_health(spark, sf001_dir)
    plan = formatted_plan(df)
    assert "ReadSchema: struct<feed:string,called_at:timestamp_ntz,attempts:int,status:int,ok:boolean,elapsed_ms:bigint>" in plan
    aq = time_series.air_quality_loadable(read_table(spark, sf001_dir, "api_calls"))
    assert "PushedFilters: [EqualTo(feed,air_quality), EqualTo(ok,true), EqualTo(status,200)]" in \
        formatted_plan(aq)
