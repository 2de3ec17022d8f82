"""Text helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r\u0085\u00a0"


def trimmed(col: Column | str) -> Column:
    """The text without white space around it: spaces, tabs, line ends and non-breaking spaces."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))
