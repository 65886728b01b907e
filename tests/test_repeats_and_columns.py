"""Gaps in repeats, exact tests and column helpers, with expected values written by hand or by brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from readframe.functions.quality import phred_array
from readframe.plans.export_jobs import qual_text


def test_numbers_are_written_in_plain_digits(spark):
    rng = random.Random(2)
    values = [0.0, 30.0, 106.69, 1e7, 12345678.9, 1e-4, 1.25e-5, 1e22, 123456789012345680.0, -1e-5, -2.5e8, 5e-324, 1.7976931348623157e308]
    values += [rng.random() * 10 ** rng.randrange(-12, 12) for _ in range(300)]
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "q double").select("q", qual_text(F.col("q")).alias("text")).collect()
    for r in rows:
        assert r.text == "." if r.q is None else (float(r.text) == r.q and set(r.text) <= set("-.0123456789"))
    texts = {r.q: r.text for r in rows}
    assert [texts[v] for v in values[:9]] == ["0", "30", "106.69", "10000000", "12345678.9", "0.0001", "0.0000125", "1" + "0" * 22, "123456789012345680"]


def test_empty_qualities_are_empty(spark):
    rows = spark.createDataFrame([("",), ("@+#",), (None,)], "qual string").select(phred_array("qual").alias("q")).collect()
    assert [r.q for r in rows] == [[], [31, 10, 2], None]
