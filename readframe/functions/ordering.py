"""Ranks, and chains of rows that lie close together, without a window over a whole table or group.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned and sorted by Spark, the sorted result
is checkpointed so partition contents are fixed, and each row's rank is its
index inside its partition plus the row counts of earlier partitions. The
per-partition count table has one row per (partition, group) and is tiny.

A running maximum is found in the same way: within each partition, and from the
largest values of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from readframe.functions.joins import join_on
from readframe.workspace import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def _placed(df: DataFrame, order: Sequence[Column], groups: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """The rows with ``_mid``, which grows by group and ``order``, and the partition ``_pid`` that holds them."""
    sort_cols = [F.asc_nulls_last(g) for g in groups] + list(order)
    if num_partitions is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(*sort_cols)
    ordered = cut_lineage(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    return ordered.withColumn("_pid", F.shiftright(F.col("_mid"), _ROW_BITS))


def rank_within(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1.. within each group (or globally) by ``order``.

    ``order`` must be a total order for deterministic ranks; exact repeats may
    take their consecutive ranks in either order.
    """
    group_cols = [F.col(g) for g in groups]
    ordered = _placed(df, order, groups, num_partitions)
    counts = ordered.groupBy(*group_cols, F.col("_pid")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    # Rows of earlier partitions in the same group; the table is (partitions x groups).
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    keys = [*groups, "_pid"]
    joined = ordered.join(
        F.broadcast(offsets.select(*keys, "_before", "_first")),
        on=[ordered[k].eqNullSafe(offsets[k]) for k in keys],
        how="inner",
    )
    joined = joined.select(
        ordered["*"], (offsets["_before"] + ordered["_mid"] - offsets["_first"] + 1).alias(rank_col)
    )
    return joined.drop("_mid", "_pid")


def chain_intervals(df: DataFrame, groups: Sequence[str], start: str, end: str, gap: int, chain_col: str = "chain") -> DataFrame:
    """Add ``chain_col``, a number that the intervals of a chain share.

    In order of ``start``, an interval joins the chain before it in its group if it
    begins at most ``gap`` behind the furthest end so far. Groups, starts and ends
    mustn't be null. A long group is spread over many tasks.
    """
    placed = _running_max(_placed(df, [F.asc(start), F.asc(end)], groups), F.col(end), groups, "_ended", upto=-1)
    begins = F.col("_ended").isNull() | (F.col(start) > F.col("_ended") + gap)
    return _running_max(placed, F.when(begins, F.col("_mid")), groups, chain_col, upto=0).drop("_ended", "_mid", "_pid")


def _running_max(placed: DataFrame, value: Column, groups: Sequence[str], name: str, upto: int) -> DataFrame:
    """Add the largest ``value`` of a group's rows as far as ``upto`` rows from each one."""
    keys = [*groups, "_pid"]
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy(*keys).agg(F.max(value).alias("_largest")).select(*keys, F.max("_largest").over(earlier).alias("_carried"))
    here = Window.partitionBy(*keys).orderBy("_mid").rowsBetween(Window.unboundedPreceding, upto)
    joined = join_on(placed, carried, keys, null_safe=False)
    return joined.withColumn(name, F.greatest(F.max(value).over(here), "_carried")).drop("_carried")
