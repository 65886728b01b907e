"""Stores, chains of intervals, row filters, duplicates and the call filter, with answers written by hand or by a plain loop."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from readframe.functions.ordering import chain_intervals
from readframe.operators import  filters
from readframe.sources import store
from readframe.streaming.call_filtering import CALL_FILE_SCHEMA


def plain_chains(intervals: list[tuple[int, int]], gap: int) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted(intervals):
        if out and start <= out[-1][1] + gap:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(c) for c in out]


def test_chains_cross_the_borders_of_partitions(spark):
    rng = random.Random(3)
    rows = [(g, s, s + rng.choice([0, 1, 5, 40])) for g in "abc" for s in rng.sample(range(20_000), 700)]
    rows += [("long", 1, 90_000), ("long", 95_000, 95_001), *(("long", s, s + 1) for s in range(10, 50_000, 97))]
    chained = chain_intervals(spark.createDataFrame(rows, "g string, start long, end long"), ["g"], "start", "end", 10)
    found = chained.groupBy("g", "chain").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").alias("n")).collect()
    for g in ("a", "b", "c", "long"):
        assert sorted((r.start, r.end) for r in found if r.g == g) == plain_chains([r[1:] for r in rows if r[0] == g], 10)
    assert sum(r.n for r in found) == len(rows)
    assert chain_intervals(spark.createDataFrame([], "g string, start long, end long"), ["g"], "start", "end", 10).count() == 0


@pytest.fixture
def many_files(spark):
    """Small partitions stay apart, so that a small store has several files."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


GOOD = "DP=20;MQ=50;DP4=5,5,5,5;PV4=1,1,1,1"


def region_calls(spark, rows, file="f1"):
    """Calls of (pos, ref, alt, qual, info), made up for the test, in one region file."""
    return spark.createDataFrame(
        [(file, "s", "chr1", pos, ".", ref, alt, float(qual), ".", info, "GT:PL:DP", "0/1:0,1,2:9") for pos, ref, alt, qual, info in rows], CALL_FILE_SCHEMA
    )
