"""Odd documents that every text operator must take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, keep string, score string, component_id string, piece string"
LONG = " ".join(f"word{i % 997} and" for i in range(30_000))
SENTENCE = "The committee met on a cold morning and read the long report aloud."


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and long texts, repeated rows, and columns named as an operator's own."""
    extra = ("x", "x", "x", "x", "x")
    rows = [
        (1, SENTENCE, "en", "a", 10, *extra),
        (1, SENTENCE, "en", "a", 10, *extra),
        (2, None, "en", "a", None, *extra),
        (3, "", None, None, 0, *extra),
        (4, " \n\t ", "en", "b", 3, *extra),
        (5, LONG, "en", "b", 3, *extra),
        (6, SENTENCE, None, "b", 3, None, None, None, None, None),
        (None, SENTENCE + " Twice.", "en", None, 3, *extra),
        (7, "12 34 -- 漢字 é\u0000 <s>", "fr", "c", 3, *extra),
        (8, "one", "en", "c", 3, *extra),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
