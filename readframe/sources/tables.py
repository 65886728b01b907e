"""Loading the input tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "lanes",
    "fastq_records",
    "fasta_lines",
    "sam_header",
    "sam_records",
    "known_variants",
    "region_calls",
    "covariate_lines",
    "interval_lines",
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
