"""CIGAR arithmetic as column expressions.

A CIGAR is read as (length, operation) pairs. ``M I S = X`` consume the
read, ``M D N = X`` consume the genome. All helpers use regular expressions
and higher-order functions over the CIGAR string, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPS = "MIDNSHP=X"
_WELL_FORMED = r"^([0-9]+[MIDNSHP=X])+$"
_ZERO_LENGTH = r"(^|[MIDNSHP=X])0+[MIDNSHP=X]"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sum_lengths(cigar: Column, ops: str) -> Column:
    """Sum of the lengths of the operations in ``ops``."""
    parts = F.regexp_extract_all(cigar, F.lit(f"([0-9]+)[{ops}]"), 1)
    return F.aggregate(parts, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long"))


def is_parsable(cigar: str | Column) -> Column:
    """Digits-then-operation pairs only, every length at least 1."""
    c = _c(cigar)
    return c.rlike(_WELL_FORMED) & ~c.rlike(_ZERO_LENGTH)


def genome_length(cigar: str | Column) -> Column:
    return _sum_lengths(_c(cigar), "MDN=X")


def read_length(cigar: str | Column) -> Column:
    return _sum_lengths(_c(cigar), "MIS=X")


def leading_clip(cigar: str | Column) -> Column:
    c = _c(cigar)
    return _sum_lengths(F.regexp_extract(c, r"^([0-9]+[SH])+", 0), "SH")


def trailing_clip(cigar: str | Column) -> Column:
    c = _c(cigar)
    return _sum_lengths(F.regexp_extract(c, r"([0-9]+[SH])+$", 0), "SH")


def op_string(cigar: str | Column) -> Column:
    """The operations alone, e.g. ``SMIMS`` for ``5S20M2I20M3S``."""
    return F.regexp_replace(_c(cigar), "[0-9]+", "")


def is_bad(cigar: str | Column, seq: str | Column) -> Column:
    """True for a malformed CIGAR; NULL CIGARs (unmapped reads) are not bad.

    Bad when: not parsable; read-consuming length differs from the sequence
    length; S or H anywhere but the ends (H outermost); the first or last
    operation other than clips is D or N; no M, = or X; two of I, D, N
    adjacent.
    """
    c = _c(cigar)
    s = _c(seq)
    ops = op_string(c)
    core = F.regexp_replace(F.regexp_replace(ops, "^H?S?", ""), "S?H?$", "")
    bad = (
        ~is_parsable(c)
        | (s.isNotNull() & (read_length(c) != F.length(s)))
        | ~ops.rlike("^H?S?[MIDNP=X]*S?H?$")
        | core.rlike("^[DN]|[DN]$")
        | ~ops.rlike("[M=X]")
        | ops.rlike("[IDN][IDN]")
    )
    return F.when(c.isNull(), F.lit(False)).otherwise(F.coalesce(bad, F.lit(True)))


def ref_end(pos: str | Column, cigar: str | Column) -> Column:
    """Last genome position covered; ``pos`` for NULL or unparsable CIGARs."""
    p = _c(pos)
    c = _c(cigar)
    return F.when(c.isNotNull() & is_parsable(c), p + genome_length(c) - 1).otherwise(p)


def unclipped_5p(pos: str | Column, cigar: str | Column, flag: str | Column = "flag") -> Column:
    """Unclipped 5' end: forward reads from the start, reverse reads from the end."""
    p = _c(pos)
    c = _c(cigar)
    reverse = (_c(flag).bitwiseAND(F.lit(16))) != 0
    value = F.when(reverse, ref_end(p, c) + trailing_clip(c)).otherwise(p - leading_clip(c))
    return F.when(c.isNotNull() & is_parsable(c), value)


def ops_array(cigar: str | Column) -> Column:
    """``array<struct<len:int, op:string>>`` of the CIGAR's operations."""
    c = _c(cigar)
    lens = F.regexp_extract_all(c, F.lit("([0-9]+)[MIDNSHP=X]"), 1)
    ops = F.regexp_extract_all(c, F.lit("[0-9]+([MIDNSHP=X])"), 1)
    return F.transform(
        F.arrays_zip(lens.alias("len"), ops.alias("op")),
        lambda e: F.struct(e["len"].cast("int").alias("len"), e["op"].alias("op")),
    )


def walk(cigar: str | Column) -> Column:
    """Operations with the genome and read offsets at which each one starts.

    Returns ``array<struct<len, op, g, r>>`` where ``g`` and ``r`` are the
    0-based genome offset from ``pos`` and read offset into ``seq``.
    """
    ops = ops_array(cigar)
    init = F.struct(
        F.array().cast("array<struct<len:int,op:string,g:int,r:int>>").alias("items"),
        F.lit(0).alias("g"),
        F.lit(0).alias("r"),
    )

    def step(acc, e):
        item = F.struct(e["len"].alias("len"), e["op"].alias("op"), acc["g"].alias("g"), acc["r"].alias("r"))
        g_step = F.when(e["op"].isin("M", "D", "N", "=", "X"), e["len"]).otherwise(0)
        r_step = F.when(e["op"].isin("M", "I", "S", "=", "X"), e["len"]).otherwise(0)
        return F.struct(
            F.array_append(acc["items"], item).alias("items"),
            (acc["g"] + g_step).alias("g"),
            (acc["r"] + r_step).alias("r"),
        )

    return F.aggregate(ops, init, step, lambda acc: acc["items"])
