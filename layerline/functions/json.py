"""JSON payload helpers built on Spark's variant type.

A payload is parsed once with ``try_parse_json``; fields are then read from
the binary variant with ``variant_get``. The variant keeps what typed
parsing loses: whether a field is absent (SQL NULL) or present as JSON
``null`` (``is_variant_null``), and what JSON type a value has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "~end~"
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse(text: Column) -> Column:
    """The JSON text as a variant; NULL when it is not valid JSON from end to end.

    The parser ignores whatever follows a complete value. The text is
    therefore parsed as the first element of an array, and the value counts
    only if the second element, appended here, is found behind it. A text
    that repeats a key within one object is not valid.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))
    first = lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == END, F.variant_get(v, "$[0]", "variant"))
    return F.transform(F.array(whole), first)[0]


def with_parsed(df: DataFrame, text_col: str, name: str = "v") -> DataFrame:
    """Add ``name``: the column ``text_col`` parsed once per row into a variant.

    The parse is produced by a one-element ``explode``. Filters on fields of
    the variant then stay above the generator instead of being pushed below
    it with the parse inlined into every condition, which would parse the
    same text once per condition. Row count is unchanged (unparsable text
    gives a NULL variant).
    """
    return df.select("*", F.explode(F.array(parse(F.col(text_col)))).alias(name))


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object (never NULL).

    Casting to a struct succeeds only for objects; a struct with one
    unlikely field name avoids materialising the object's entries.
    """
    return F.coalesce(F.try_variant_get(v, "$", "struct<__object_probe__:int>").isNotNull(), F.lit(False))


def field(v: Column, path: str) -> Column:
    """The variant at ``path`` (SQL NULL when absent)."""
    return F.variant_get(v, path, "variant")


def get(v: Column, path: str, type_name: str) -> Column:
    """The value at ``path`` cast to ``type_name``; NULL when absent, JSON null or not castable."""
    return F.try_variant_get(v, path, type_name)


def json_type(v: Column, path: str) -> Column:
    """The JSON type name of the value at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(field(v, path))


def is_json_null(v: Column, path: str) -> Column:
    """True when the field is present with the JSON value ``null`` (never NULL)."""
    return F.coalesce(F.is_variant_null(field(v, path)), F.lit(False))


def is_string(v: Column, path: str) -> Column:
    """True when the field holds a JSON string (never NULL)."""
    return F.coalesce(json_type(v, path) == F.lit("STRING"), F.lit(False))


def is_number(v: Column, path: str) -> Column:
    """True when the field holds a JSON number (never NULL)."""
    return F.coalesce(json_type(v, path).rlike(NUMBER_TYPES), F.lit(False))


def string_field(v: Column, path: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    return F.when(is_string(v, path), get(v, path, "string"))
