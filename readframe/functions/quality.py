"""Phred+33 base qualities as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PHRED_OFFSET = 33


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phred_array(qual: str | Column) -> Column:
    """``array<int>``: each character's code minus 33, in order."""
    # Splitting an empty string gives one empty part.
    return F.transform(F.filter(F.split(_c(qual), ""), lambda ch: ch != ""), lambda ch: F.ascii(ch) - PHRED_OFFSET)


def error_probabilities(q: Column) -> Column:
    return F.transform(q, lambda x: F.pow(F.lit(10.0), -x / 10.0))


def dup_score(qual: str | Column, min_q: int = 15) -> Column:
    """Sum of base qualities at or above ``min_q``; the duplicate-marking score."""
    return F.aggregate(
        phred_array(qual), F.lit(0), lambda acc, x: acc + F.when(x >= min_q, x).otherwise(0)
    )


def min_quality(qual: Column) -> Column:
    return F.array_min(phred_array(qual))


def encode_phred(q: Column) -> Column:
    """Inverse of :func:`phred_array` for an ``array<int>``."""
    return F.array_join(F.transform(q, lambda x: F.chr(x + PHRED_OFFSET)), "")
