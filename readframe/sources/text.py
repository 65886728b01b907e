"""Line-numbered reading of text files.

Plain text splits into several partitions; gzip files are one split each.
Line numbers come from each split's row order plus prefix sums of the
earlier splits' line counts, so no task sees a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from readframe.workspace import cut_lineage


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(file, line_no, line)`` with 1-based line numbers per file."""
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )
    raw = cut_lineage(raw.withColumn("_mid", F.monotonically_increasing_id()))
    splits = raw.groupBy("file", "split_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    w = Window.partitionBy("file").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = raw.join(F.broadcast(splits.drop("_n")), ["file", "split_start"])
    return out.select(
        "file", (F.col("_before") + F.col("_mid") - F.col("_first") + 1).alias("line_no"), "line"
    )
