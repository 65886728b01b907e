"""Typed inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readframe.sources.fasta import read_fasta
from readframe.sources.fastq import read_fastq
from readframe.sources.sam import read_sam
from readframe.sources.tables import table
from readframe.workspace import cut_lineage

DEFAULT_RUN = "heart"


def alignments(spark: SparkSession, root: str) -> DataFrame:
    return read_sam(table(spark, root, "sam_records"), table(spark, root, "sam_header"))


def genome(spark: SparkSession, root: str, block_size: int = 1000) -> tuple[DataFrame, DataFrame]:
    """``(blocks, contigs)`` of the FASTA table, materialized once.

    The genome is a fixed-size reference that most jobs join several times;
    a reliable checkpoint keeps its line-positioning plan from being
    recomputed in every branch.
    """
    blocks, contigs = read_fasta(table(spark, root, "fasta_lines"), block_size)
    return cut_lineage(blocks), cut_lineage(contigs)


def reads(spark: SparkSession, root: str) -> DataFrame:
    return read_fastq(table(spark, root, "fastq_records"), table(spark, root, "lanes"))
