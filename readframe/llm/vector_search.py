"""What vector searches share: clean vectors, and a grid of blocks to search.

Every query meets every vector, but in blocks: vectors are dealt into blocks of a
fixed number of rows and queries into groups of a fixed number, and a task searches
one block for one group. It returns each query's best rows there, from which the
best of all follow. Memory depends on the block size alone.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clean_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector has components, all of them finite."""
    vectors = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).dropna()
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return vectors.where((F.size("vector") > 0) & finite)


def search_in_blocks(
    vectors: DataFrame,
    is_query: Column,
    best_in_block: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    k: int,
    score_type: str,
    block_rows: int,
    group_rows: int,
) -> DataFrame:
    """Each query's ``k`` best rows: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``best_in_block`` takes ids and vectors of a block and of a group of queries
    and gives query ids, row ids and scores, for each query at least its ``k``
    best in the block. Vectors only meet those of their own length. Ties go to
    the smaller ``vec_id``. Rows that are equal in id and vector count as one.
    """
    vectors = vectors.withColumn("size", F.size("vector"))
    rows, queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    vectors = vectors.distinct()
    blocks, groups = rows // block_rows + 1, queries // group_rows + 1
    number = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")
    data = vectors.select("id", "vector", "size", number.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    asked = vectors.where(is_query).select("id", "vector", "size", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), group.alias("group"))

    def search(block, group):
        import pyarrow as pa

        if block.num_rows and group.num_rows:
            found = best_in_block(*_arrays(block), *_arrays(group))
        else:
            found = ([], [], [])
        kind = pa.int64() if score_type == "bigint" else pa.float64()
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], kind)], names=["query_id", "vec_id", "score"])

    keys = ("size", "block", "group")
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, f"query_id bigint, vec_id bigint, score {score_type}")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _arrays(table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    return table["id"].to_numpy(), vectors.flatten().to_numpy().reshape(table.num_rows, -1)
