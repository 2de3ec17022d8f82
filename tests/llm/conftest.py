"""Shared fixtures for the corpus operators."""

from __future__ import annotations

import pytest

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


@pytest.fixture
def documents(spark):
    """Build a ``documents`` table from (doc_id, text, lang, source) rows, with columns whose names might clash."""
    def build(rows):
        schema = "doc_id long, text string, lang string, source string, id string, row int, kept string, chunk int"
        return spark.createDataFrame([(*row, "x", 1, "y", 2) for row in rows], schema)

    return build
