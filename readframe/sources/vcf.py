"""VCF records: known sites and per-region calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dot_null(c):
    return F.when(c != ".", c)


def info_map(info) -> F.Column:
    """``key=value;FLAG`` to a map; a bare flag maps to 'true'; first key wins."""
    entries = F.transform(
        F.filter(F.split(info, ";"), lambda e: F.length(e) > 0),
        lambda e: F.named_struct(
            F.lit("k"), F.get(F.split(e, "=", 2), 0), F.lit("v"), F.coalesce(F.get(F.split(e, "=", 2), 1), F.lit("true"))
        ),
    )
    first = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, 1, i), lambda x: x["k"] == e["k"]))
    return F.map_from_entries(first)


def read_vcf(sites: DataFrame) -> DataFrame:
    """One row per record and alternate allele, with a 1-based ``allele_index``."""
    exploded = sites.select(
        F.col("chrom").alias("contig"),
        F.col("pos").cast("long").alias("pos"),
        dot_null(F.col("id")).alias("id"),
        F.col("ref"),
        F.posexplode(F.split(F.col("alt"), ",")).alias("i", "alt_allele"),
        F.col("qual").cast("double").alias("qual"),
        dot_null(F.col("filter")).alias("filter"),
        info_map(F.col("info")).alias("info"),
    )
    return exploded.select(
        "contig", "pos", "id", "ref", F.col("alt_allele").alias("alt"),
        (F.col("i") + 1).cast("int").alias("allele_index"), "qual", "filter", "info",
    )


def vcf_text_sites(lines: DataFrame) -> DataFrame:
    """VCF text lines (``line`` column) to the eight site columns."""
    body = lines.where(~F.col("line").startswith("#") & (F.length("line") > 0))
    p = F.split(F.col("line"), "\t")
    return body.select(
        F.get(p, 0).alias("chrom"), F.get(p, 1).try_cast("long").alias("pos"), F.get(p, 2).alias("id"),
        F.get(p, 3).alias("ref"), F.get(p, 4).alias("alt"),
        F.when(F.get(p, 5) != ".", F.get(p, 5)).try_cast("double").alias("qual"),
        F.get(p, 6).alias("filter"), F.get(p, 7).alias("info"),
    )
