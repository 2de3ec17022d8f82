"""Calling the remote services for a table of requests.

A request table (one row per capital, city, station or coordinate) becomes
a response table with ``mapInPandas``: each partition opens one transport
and sends its requests in turn, with a shared retry policy, so the calls
run in parallel across tasks and the partition count caps the concurrency
a provider's quota allows. A failed call is a row too (status 0 for a
transport error), never an exception that fails the task.

Calls have side effects and a task can be retried, so land the responses
once (``land_responses``) and parse the landed table, rather than
re-evaluating the response DataFrame.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.streaming.state import AppendTable

RESPONSE_FIELDS = [
    T.StructField("attempts", T.IntegerType()), T.StructField("status", T.IntegerType()),
    T.StructField("ok", T.BooleanType()), T.StructField("elapsed_ms", T.LongType()),
    T.StructField("body", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("called_at", T.TimestampNTZType()),
]

# A transport sends one request and returns (status, body); it raises on a transport error.
Transport = Callable[[str, str, float], tuple[int, str | None]]


@dataclass(frozen=True)
class RetryPolicy:
    """Up to ``attempts`` tries; after a retryable outcome, wait ``waits[i]`` seconds before try i + 2.

    Success is a 2xx status. Transport errors (status 0) and the listed
    statuses are retried; any other status is final after one try.
    """

    attempts: int = 3
    waits: tuple[float, ...] = (2.0, 4.0)
    retry_statuses: frozenset[int] = field(default_factory=lambda: frozenset({429, 500, 502, 503, 504}))
    timeout_s: float = 30.0


def http_transport() -> Transport:
    """A transport over ``urllib``: GET or POST without a body, UTF-8 text back."""
    import urllib.error
    import urllib.request

    def send(method: str, url: str, timeout: float) -> tuple[int, str | None]:
        req = urllib.request.Request(url, method=method)
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return send


def _call(transport: Transport, method: str, url: str, policy: RetryPolicy,
          sleep: Callable[[float], None]) -> tuple[int, int, str | None, str | None, float]:
    status, body, error, tries = 0, None, None, 0
    started = time.monotonic()
    for attempt in range(1, policy.attempts + 1):
        tries = attempt
        try:
            status, body = transport(method, url, policy.timeout_s)
            error = None
        except Exception as exc:
            status, body, error = 0, None, f"{type(exc).__name__}: {exc}"
        if 200 <= status < 300 or (status != 0 and status not in policy.retry_statuses):
            break
        if attempt < policy.attempts:
            sleep(policy.waits[min(attempt - 1, len(policy.waits) - 1)] if policy.waits else 0)
    return tries, status, body, error, (time.monotonic() - started) * 1000


def fetch_responses(requests: DataFrame, transport_factory: Callable[[], Transport] = http_transport,
                    policy: RetryPolicy = RetryPolicy(), sleep: Callable[[float], None] = time.sleep,
                    partitions: int | None = None) -> DataFrame:
    """One response row per request row: the request's columns plus attempts, status, body and timing.

    ``requests`` needs ``method`` and ``url`` columns. ``partitions`` caps
    the number of concurrent callers.
    """
    import datetime as dt

    import pandas as pd

    def call_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            out = []
            for method, url in zip(pdf["method"], pdf["url"]):
                called_at = dt.datetime.now(dt.UTC).replace(tzinfo=None)
                tries, status, body, error, elapsed = _call(transport, method, url, policy, sleep)
                out.append((tries, status, 200 <= status < 300, int(elapsed), body, error, called_at))
            extra = pd.DataFrame(out, columns=["attempts", "status", "ok", "elapsed_ms", "body", "error",
                                               "called_at"], index=pdf.index)
            yield pd.concat([pdf, extra], axis=1)

    reqs = requests if partitions is None else requests.repartition(partitions)
    return reqs.mapInPandas(call_partition, T.StructType(reqs.schema.fields + RESPONSE_FIELDS))


def land_responses(responses: DataFrame, landing: AppendTable, execution_id: str) -> DataFrame:
    """Write one run's responses once under its run id and return the landed rows."""
    landing.write_unit(responses.withColumn("execution_id", F.lit(execution_id)), execution_id)
    return landing.read_unit(execution_id)


def path_segment(col: Column) -> Column:
    """URL-encode text for a path segment (a space becomes %20, not +)."""
    return F.regexp_replace(F.url_encode(col), r"\+", "%20")


def air_quality_requests(capital_keys: DataFrame, base_url: str) -> DataFrame:
    """One feed request per (capital, ISO2) key: ``<base_url>/feed/<capital>/``. Tokens stay out of URLs."""
    return capital_keys.select(
        F.lit("air_quality").alias("feed"), F.lit("GET").alias("method"),
        F.concat(F.lit(base_url.rstrip("/") + "/feed/"), path_segment(F.col("capital")), F.lit("/")).alias("url"),
        F.col("code_iso2").alias("req_country"), F.col("capital").alias("req_city"))


def weather_requests(points: DataFrame, base_url: str) -> DataFrame:
    """One current-weather request per (country, city, latitude, longitude), in UTC."""
    query = F.format_string("?latitude=%s&longitude=%s&current=temperature_2m,relative_humidity_2m,precipitation,"
                            "wind_speed_10m,weather_code&timezone=UTC", F.col("latitude"), F.col("longitude"))
    return points.select(
        F.lit("weather").alias("feed"), F.lit("GET").alias("method"),
        F.concat(F.lit(base_url.rstrip("/") + "/v1/forecast"), query).alias("url"),
        F.col("country").alias("req_country"), F.col("city").alias("req_city"),
        F.col("latitude").cast("double").alias("req_lat"), F.col("longitude").cast("double").alias("req_lon"))
