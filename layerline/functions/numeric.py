"""Exact decimal rounding and range checks as column expressions.

Values are rounded half away from zero (``HALF_UP`` on decimals) to the
target scale. A double is first widened to ``decimal(38,17)``; Spark turns a
double into a decimal through its shortest decimal text, so ``2.345`` rounds
to ``2.35``. A value that does not fit the target type becomes NULL here;
``fits_decimal`` tells such an overflow apart from a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,17)"


def wide_decimal(col: Column) -> Column:
    """A number as ``decimal(38,17)``; NULL when it is missing or too large."""
    return col.try_cast(WIDE)


def round_to_decimal(col: Column, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` places and type as ``decimal(precision, scale)``.

    NULL when the input is NULL or the rounded value does not fit.
    """
    return F.round(col.try_cast(WIDE), scale).try_cast(f"decimal({precision},{scale})")


def fits_decimal(col: Column, precision: int, scale: int) -> Column:
    """False when a non-NULL value, once rounded, does not fit ``decimal(precision, scale)``."""
    return col.isNull() | round_to_decimal(col, precision, scale).isNotNull()


def round_to_int(col: Column, type_name: str = "int") -> Column:
    """Round half away from zero to an integer type; NULL when out of range."""
    return F.round(col.try_cast(WIDE), 0).try_cast(type_name)


def mean_rounded_twice(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to 2 places, then to a whole number.

    The quotient is computed with 11 decimal places, enough to keep exact
    ties of the first rounding on the right side for counts below 10^10.
    0 when ``count`` is 0.
    """
    quotient = total.cast("decimal(20,0)") / F.nullif(count, F.lit(0)).cast("decimal(10,0)")
    return F.coalesce(F.round(F.round(quotient, 2), 0).cast("bigint"), F.lit(0).cast("bigint"))
