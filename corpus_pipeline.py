"""From raw documents to packed training sequences, in five stages.

Low-quality documents go, blocks that an earlier document has are deleted, of each
group of near-duplicates one stays, sources are mixed evenly, and what is left is
packed into sequences. Each stage reads the whole table that the one before it
wrote.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <output>
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readframe.llm.batches import new_name
from readframe.llm.line_dedup import remove_shared_blocks
from readframe.llm.mixing import mix_sources
from readframe.llm.packing import pack_documents
from readframe.llm.quality import score_quality
from readframe.llm.queries import tokenizer_file
from readframe.llm.simhash import near_duplicates
from readframe.sources.tables import table
from readframe.workspace import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return score_quality(docs).where("keep").select(docs.columns)


def drop_repeated_blocks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the blocks that an earlier one has."""
    return remove_shared_blocks(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, and of equal ids the smallest text hash.

    Documents without an id come last, and stay if their group has no other.
    """
    name = new_name(docs, "key")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    keyed = docs.withColumn(name, key)
    first = near_duplicates(keyed, id_col=name).where(F.col(name) == F.col("component_id")).select(name).distinct()
    return keyed.join(first, name, "left_semi").dropDuplicates([name]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out at random, so that all sources give the same amount of text."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_low_quality),
    ("line dedup", drop_repeated_blocks),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the folder's documents, each one's result written before the next begins."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
