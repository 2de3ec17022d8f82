"""Landed country records: parsing, quarantine and the staging projections.

``country_feed`` holds one landed JSON object per row, tagged with its run
(``execution_id``), the request ``slice`` it answered and its ordinal
``record_no`` in the response. Each payload is parsed once into a variant;
the projections below read typed fields from it.

A missing field takes its default (empty map or list, or NULL), but a
record whose ``name``, ``latlng`` or ``flags`` is present as JSON ``null`` is
rejected, as is a record that is not a JSON object or has no string
``cca3``. A JSON-null ``capital``, ``population`` or ``borders`` is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.functions import built_once
from layerline.functions import json as J
from layerline.functions.numeric import round_to_decimal

COUNTRY_SLICES = ("basic", "geo", "culture")
FULL_SLICE = "full"
REGION_SLICE_PREFIX = "region:"

# Rejection reasons, in the order they are tested.
UNPARSABLE = "UNPARSABLE"
NO_CODE = "NO_CODE"
NULL_NAME = "NULL_NAME"
NULL_LATLNG = "NULL_LATLNG"
NULL_FLAGS = "NULL_FLAGS"
NULL_FIELD_REASONS = (("name", NULL_NAME), ("latlng", NULL_LATLNG), ("flags", NULL_FLAGS))

NATIVE_NAME_TYPE = "map<string,struct<official:string,common:string>>"
CURRENCIES_TYPE = "map<string,struct<name:string,symbol:string>>"

BASIC_COLUMNS = ["code_iso2", "code_iso3", "name_common", "name_official", "name_native", "capital",
                 "region", "subregion", "area", "population"]
GEO_COLUMNS = ["code_iso2", "code_iso3", "latitude", "longitude", "landlocked", "borders"]
CULTURE_COLUMNS = ["code_iso2", "code_iso3", "code_numeric", "languages", "currencies", "timezones",
                   "flag_emoji", "flag_svg", "independent", "un_member"]
# The 22 attributes of the country history, in table order.
COUNTRY_ATTRIBUTES = BASIC_COLUMNS + GEO_COLUMNS[2:] + CULTURE_COLUMNS[2:]


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add the parsed payload ``v`` (variant) and ``parsed`` (payload is a JSON object)."""
    return J.with_parsed(feed, "payload").withColumn("parsed", J.is_object(F.col("v")))


def read_country_payloads(feed: DataFrame) -> DataFrame:
    """One row per landed record: its ids, whether it parsed, its codes and the text as given."""
    parsed = parse_feed(feed)
    v = F.col("v")
    return parsed.select(
        "execution_id", "slice", "record_no", "parsed",
        F.when(F.col("parsed"), J.string_field(v, "$.cca2")).alias("cca2"),
        F.when(F.col("parsed"), J.string_field(v, "$.cca3")).alias("cca3"),
        F.col("payload").alias("payload_text"),
    )


@built_once
def reject_reason(null_checks: tuple[str, ...] = ("name", "latlng", "flags")) -> Column:
    """The first reason a parsed record cannot be staged, or NULL when it can.

    ``null_checks`` names the fields whose JSON-null value rejects the record.
    """
    v = F.col("v")
    reason = F.when(~F.col("parsed"), F.lit(UNPARSABLE)).when(~J.is_string(v, "$.cca3"), F.lit(NO_CODE))
    for name, code in NULL_FIELD_REASONS:
        if name in null_checks:
            reason = reason.when(J.is_json_null(v, f"$.{name}"), F.lit(code))
    return reason


def quarantine_country_records(feed: DataFrame) -> DataFrame:
    """Records of the country slices (basic, geo, culture, full) that are rejected, with a reason each."""
    parsed = parse_feed(feed.where(F.col("slice").isin(*COUNTRY_SLICES, FULL_SLICE)))
    return (parsed.withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull())
            .select("execution_id", "slice", "record_no", "reason"))


def valid_records(feed: DataFrame, slices: tuple[str, ...],
                  null_checks: tuple[str, ...] = ("name", "latlng", "flags")) -> DataFrame:
    """Parsed records of ``slices`` that pass every check; repeats are kept."""
    parsed = parse_feed(feed.where(F.col("slice").isin(*slices)))
    return parsed.where(reject_reason(null_checks).isNull())


@built_once
def _basic() -> list[Column]:
    v = F.col("v")
    return [
        J.get(v, "$.cca2", "string").alias("code_iso2"),
        J.get(v, "$.cca3", "string").alias("code_iso3"),
        J.get(v, "$.name.common", "string").alias("name_common"),
        J.get(v, "$.name.official", "string").alias("name_official"),
        F.coalesce(J.get(v, "$.name.nativeName", NATIVE_NAME_TYPE),
                   F.create_map().cast(NATIVE_NAME_TYPE)).alias("name_native"),
        F.coalesce(J.get(v, "$.capital", "array<string>"), F.array().cast("array<string>")).alias("capital"),
        J.get(v, "$.region", "string").alias("region"),
        J.get(v, "$.subregion", "string").alias("subregion"),
        round_to_decimal(J.get(v, "$.area", "decimal(38,17)"), 15, 2).alias("area"),
        J.get(v, "$.population", "bigint").alias("population"),
    ]


@built_once
def _geo() -> list[Column]:
    v = F.col("v")
    return [
        round_to_decimal(J.get(v, "$.latlng[0]", "decimal(38,17)"), 10, 6).alias("latitude"),
        round_to_decimal(J.get(v, "$.latlng[1]", "decimal(38,17)"), 10, 6).alias("longitude"),
        J.get(v, "$.landlocked", "boolean").alias("landlocked"),
        F.coalesce(J.get(v, "$.borders", "array<string>"), F.array().cast("array<string>")).alias("borders"),
    ]


def _map_or_empty(v: Column, path: str, kind: str) -> Column:
    """The map at ``path``: empty when the field is absent, NULL when it is JSON null."""
    return F.when(J.is_json_null(v, path), F.lit(None).cast(kind)).otherwise(
        F.coalesce(J.get(v, path, kind), F.create_map().cast(kind)))


@built_once
def _culture() -> list[Column]:
    v = F.col("v")
    return [
        J.get(v, "$.ccn3", "string").alias("code_numeric"),
        _map_or_empty(v, "$.languages", "map<string,string>").alias("languages"),
        _map_or_empty(v, "$.currencies", CURRENCIES_TYPE).alias("currencies"),
        F.coalesce(J.get(v, "$.timezones", "array<string>"), F.array().cast("array<string>")).alias("timezones"),
        J.get(v, "$.flag", "string").alias("flag_emoji"),
        J.get(v, "$.flags.svg", "string").alias("flag_svg"),
        J.get(v, "$.independent", "boolean").alias("independent"),
        J.get(v, "$.unMember", "boolean").alias("un_member"),
    ]


@built_once
def _codes() -> list[Column]:
    v = F.col("v")
    return [J.get(v, "$.cca2", "string").alias("code_iso2"), J.get(v, "$.cca3", "string").alias("code_iso3")]


def flatten_country_basic(feed: DataFrame) -> DataFrame:
    """The ten basic staging columns for every valid basic-slice record."""
    recs = valid_records(feed, ("basic",), ("name",))
    return recs.select("execution_id", "record_no", *_basic())


def flatten_country_geo(feed: DataFrame) -> DataFrame:
    """The six geo staging columns for every valid geo-slice record."""
    recs = valid_records(feed, ("geo",), ("latlng",))
    return recs.select("execution_id", "record_no", *_codes(), *_geo())


def flatten_country_culture(feed: DataFrame) -> DataFrame:
    """The ten culture staging columns for every valid culture-slice record."""
    recs = valid_records(feed, ("culture",), ("flags",))
    return recs.select("execution_id", "record_no", *_codes(), *_culture())


def flatten_country_full(feed: DataFrame) -> DataFrame:
    """All 22 history attributes from each valid full-slice record."""
    recs = valid_records(feed, (FULL_SLICE,))
    v = F.col("v")
    return recs.select("execution_id", "record_no", *_basic(), *_geo(), *_culture())


def stage_slice(feed: DataFrame, slice_name: str) -> DataFrame:
    """Valid records of one slice projected to that slice's staging columns.

    Records are judged by every rejection rule, as a load does, so that a
    quarantined record never reaches staging.
    """
    recs = valid_records(feed, (slice_name,))
    v = F.col("v")
    cols = {"basic": _basic(), "geo": _codes() + _geo(), "culture": _codes() + _culture(),
            FULL_SLICE: _basic() + _geo() + _culture()}[slice_name]
    return recs.select("execution_id", "record_no", "fetched_at", *cols)


def staging_rows(feed: DataFrame, slice_name: str) -> DataFrame:
    """The rows that a run stages for one slice, and whether a load may join them (``joinable``).

    Staged is what passes the slice's own checks; joined only what no rule rejects.
    """
    own = {"basic": ("name",), "geo": ("latlng",), "culture": ("flags",)}[slice_name]
    cols = {"basic": _basic(), "geo": _codes() + _geo(), "culture": _codes() + _culture()}[slice_name]
    return valid_records(feed, (slice_name,), own).select("execution_id", "record_no", *cols, reject_reason().isNull().alias("joinable"))


def run_times(feed: DataFrame) -> DataFrame:
    """Each run with its ``run_ts``, the earliest ``fetched_at`` among its records."""
    return feed.groupBy("execution_id").agg(F.min("fetched_at").alias("run_ts"))


def region_records(feed: DataFrame, regions: tuple[str, ...]) -> DataFrame:
    """Parsed records of the ``region:<r>`` slices for the listed regions, with a string ``cca3``.

    Repeated records are kept: each counts in the statistics.
    """
    slices = tuple(REGION_SLICE_PREFIX + r for r in regions)
    parsed = parse_feed(feed.where(F.col("slice").isin(*slices)))
    v = F.col("v")
    return (parsed.where(F.col("parsed") & J.get(v, "$.cca3", "string").isNotNull())
            .select("execution_id",
                    F.col("slice").substr(F.lit(len(REGION_SLICE_PREFIX) + 1), F.length("slice")).alias("region"),
                    J.get(v, "$.population", "bigint").alias("population"),
                    J.get(v, "$.area", "decimal(38,17)").alias("area"),
                    J.get(v, "$.landlocked", "boolean").alias("landlocked"),
                    J.get(v, "$.independent", "boolean").alias("independent"),
                    J.get(v, "$.unMember", "boolean").alias("un_member")))


# Field sets requested from the country service (it answers at most 10 fields per request):
# the three staging slices, the political fields, and the lookup set used by name, region and
# subregion searches.
FIELD_SETS = {
    "basic": "cca2,cca3,name,capital,region,subregion,area,population",
    "geo": "cca2,cca3,latlng,landlocked,borders",
    "culture": "cca2,cca3,languages,currencies,timezones,flags",
    "political": "cca2,cca3,independent,unMember,ccn3",
    "lookup": "cca2,cca3,name,capital,region,subregion,latlng,area,population,flags",
}


def request_for_slice(slice_col: Column) -> tuple[Column, Column]:
    """The request path and the field list that a landed slice answers.

    Staging slices ask ``/all`` for their own field set, ``region:<r>``
    slices ask ``/region/<r>`` for the lookup set, and ``full`` asks ``/all``
    without a field list.
    """
    fields = F.lit(None).cast("string")
    path = F.lit("/all")
    for name in ("basic", "geo", "culture"):
        fields = F.when(slice_col == name, F.lit(FIELD_SETS[name])).otherwise(fields)
    is_region = slice_col.startswith(REGION_SLICE_PREFIX)
    fields = F.when(is_region, F.lit(FIELD_SETS["lookup"])).otherwise(fields)
    path = F.when(is_region, F.concat(F.lit("/region/"), slice_col.substr(F.lit(len(REGION_SLICE_PREFIX) + 1), F.length(slice_col)))) \
        .otherwise(path)
    query = F.when(fields.isNotNull(), F.concat(path, F.lit("?fields="), fields)).otherwise(path)
    return query, F.split(fields, ",")


def select_country_fields(feed: DataFrame) -> DataFrame:
    """Each landed record reduced to the field set of the request it answered.

    Columns: the record ids, ``request`` (path and query), ``fields`` (the
    declared list, NULL when unrestricted), ``selected`` (the payload's
    declared top-level fields as JSON, absent fields omitted) and ``extra``
    (top-level fields the answer carried beyond the declared set).
    """
    parsed = parse_feed(feed).where(F.col("parsed"))
    request, fields = request_for_slice(F.col("slice"))
    all_fields = sorted({f for s in FIELD_SETS.values() for f in s.split(",")})
    v = F.col("v")
    keys = F.json_object_keys(F.col("payload"))
    kept = F.struct(*[F.when(F.coalesce(F.array_contains(F.col("fields"), f), F.lit(True)), J.field(v, f"$.{f}"))
                      .alias(f) for f in all_fields])
    return (parsed.select("execution_id", "slice", "record_no", "payload", "v", request.alias("request"),
                          fields.alias("fields"))
            .select("execution_id", "slice", "record_no", "request", "fields",
                    F.to_json(kept).alias("selected"),
                    F.when(F.col("fields").isNotNull(), F.array_except(keys, F.col("fields")))
                    .otherwise(F.array().cast("array<string>")).alias("extra")))
