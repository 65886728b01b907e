"""Mixing sources to target weights by Poisson replication.

Each source gets a rate: how often its documents are to be repeated on average so
that the source makes up its share of the mixture. A document's number of copies is
a Poisson number with that mean, found by inverting the distribution at a number
between 0 and 1 that is hashed from the seed and the document. Documents are
decided one by one, so a source of any size is mixed in parallel. The copies are
then shuffled over the whole mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readframe.workspace import stored

SEED = 17


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    repeat: float = 1.0,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    copy_col: str = "copy",
) -> DataFrame:
    """The input's columns and ``copy`` (from 0), in random order.

    ``weights`` are the sources' shares of the mixture's text; they needn't
    add up to 1. Without them all sources, a null one included, get the same
    share. Sources that aren't in ``weights``, or that have no text, have
    weight 0 and are left out. ``repeat`` is the mixture's size as a multiple of
    the input's. Each row is decided by its own number, made from its id, its text and
    its place in the input, so equal rows aren't all kept or all dropped. An input column
    named as ``copy_col`` is replaced.
    """
    # The input travels as one column, so that none of its names can clash with those used here.
    rows = docs.drop(copy_col).select(F.struct("*").alias("row"))
    doc_id, text, source = (F.col("row")[c] for c in (id_col, text_col, source_col))
    size = F.coalesce(F.octet_length(text.cast("string")), F.lit(0))
    sizes = stored(rows.groupBy(source.alias("source")).agg(F.sum(size).cast("double").alias("size")).where("size > 0"))
    weight = F.lit(1.0 if weights is None else 0.0)
    for name, share in (weights or {}).items():
        weight = F.when(F.col("source").cast("string").eqNullSafe(F.lit(name)), float(share)).otherwise(weight)
    weighted = sizes.withColumn("weight", weight).where("weight > 0")
    total = sizes.agg(F.sum("size")).first()[0] or 0.0
    shares = weighted.agg(F.sum("weight")).first()[0] or 1.0
    rate = F.lit(repeat * total / shares) * F.col("weight") / F.col("size")
    rates = weighted.select("source", poisson_steps(rate).alias("steps"))

    numbered = rows.withColumn("number", F.xxhash64(F.lit(seed), doc_id, text, F.monotonically_increasing_id()))
    mixed = numbered.join(rates, source.eqNullSafe(F.col("source")))
    copies = F.array_repeat(F.lit(0), poisson_number(F.col("steps"), F.col("number")))
    mixed = mixed.select("row", "number", F.posexplode(copies).alias("copy", "zero"))
    # A hash deals the copies over all tasks at random, and orders them at random within each.
    placed = mixed.select("row", "copy", F.xxhash64("number", "copy").alias("place")).repartition("place").sortWithinPartitions("place")
    return placed.select("row.*", F.col("copy").alias(copy_col))


def poisson_number(table: Column, key: Column) -> Column:
    """How many steps of a distribution function lie up to the number from 0 to 1 that ``key`` stands for."""
    uniform = F.shiftrightunsigned(key, 11).cast("double") / F.lit(float(1 << 53))
    start = F.struct(uniform.alias("u"), table["first"].alias("n"))
    # The number travels in the state, so that it is hashed once a row.
    return F.aggregate(table["steps"], start, lambda s, x: F.struct(s["u"].alias("u"), (s["n"] + (x <= s["u"]).cast("int")).alias("n")), lambda s: s["n"])


def poisson_steps(rate: Column) -> Column:
    """The Poisson distribution function at ``first``, ``first + 1``, ... as far as it differs from 0 and 1.

    A number u between 0 and 1 stands for as many copies as there are steps up to
    u, the ``first`` ones at 0 included. The table's length grows with the root of
    the rate. Terms are added up relative to the first one and divided by their
    sum, so large rates don't underflow.
    """
    spread = 10 * F.sqrt(rate) + 20
    first, last = F.greatest(F.floor(rate - spread), F.lit(0)).cast("int"), F.ceil(rate + spread).cast("int")
    start = F.struct(F.lit(0.0).alias("log"), F.lit(1.0).alias("sum"), F.array(F.lit(1.0)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    steps = F.aggregate(F.sequence(first + 1, last), start, add, lambda state: F.filter(F.transform(state["steps"], lambda x: x / state["sum"]), lambda x: x < 1))
    return F.struct(first.alias("first"), steps.alias("steps"))
