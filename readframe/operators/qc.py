"""Quality-control summaries of alignments and reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readframe.functions import flags as fl


def alignment_flag_summary(aln: DataFrame) -> DataFrame:
    """Counts per read group by flag category, every row counted."""
    primary = fl.is_primary()
    both_mapped = fl.any_set(fl.PAIRED) & fl.none_set(fl.UNMAPPED | fl.MATE_UNMAPPED)
    mate_other = both_mapped & F.coalesce(F.col("mate_contig") != F.col("contig"), F.lit(False))

    def n(cond):
        return F.count(F.when(cond, 1)).cast("long")

    return aln.groupBy("read_group").agg(
        F.count(F.lit(1)).alias("total"),
        n(fl.any_set(fl.SECONDARY)).alias("secondary"),
        n(fl.any_set(fl.SUPPLEMENTARY)).alias("supplementary"),
        n(fl.any_set(fl.DUPLICATE)).alias("duplicates"),
        n(fl.any_set(fl.QC_FAIL)).alias("qc_fail"),
        n(fl.none_set(fl.UNMAPPED)).alias("mapped"),
        n(primary & fl.any_set(fl.PAIRED)).alias("paired"),
        n(primary & fl.any_set(fl.FIRST)).alias("read1"),
        n(primary & fl.any_set(fl.SECOND)).alias("read2"),
        n(primary & fl.all_set(fl.PAIRED | fl.PROPER_PAIR) & fl.none_set(fl.UNMAPPED)).alias("proper"),
        n(primary & both_mapped).alias("both_mapped"),
        n(primary & fl.all_set(fl.PAIRED | fl.MATE_UNMAPPED) & fl.none_set(fl.UNMAPPED)).alias("singletons"),
        n(primary & mate_other).alias("mate_other_contig"),
        n(primary & mate_other & (F.col("mapq") >= 5)).alias("mate_other_contig_q5"),
    )


def insert_size_percentiles(aln: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Insert-size count, mean and approximate quartiles and tail per read group.

    ``percentile_approx`` keeps a bounded sketch per group, so a huge read
    group never has to be sorted in one task; ``accuracy`` 10,000 keeps the
    rank error near 1/10,000 of the count.
    """
    vals = aln.where(
        fl.none_set(fl.SECONDARY | fl.SUPPLEMENTARY | fl.DUPLICATE | fl.UNMAPPED | fl.MATE_UNMAPPED)
        & fl.all_set(fl.PAIRED | fl.PROPER_PAIR)
        & (F.col("tlen") > 0)
    )
    pct = F.percentile_approx("tlen", [0.25, 0.5, 0.75, 0.95], accuracy)
    g = vals.groupBy("read_group").agg(F.count(F.lit(1)).alias("n"), F.avg("tlen").alias("mean"), pct.alias("p"))
    return g.select(
        "read_group", F.col("n").cast("long"), "mean",
        *[F.col("p")[i].cast("long").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )


def read_quality_profile(reads: DataFrame) -> DataFrame:
    """Mean quality, share of qualities under 20 and share of N per (lane, mate, cycle)."""
    cyc = reads.select(
        "sample", "mate",
        F.posexplode(F.arrays_zip(F.split("qual", "").alias("qc"), F.split("seq", "").alias("b"))).alias("cycle", "z"),
    ).where(F.col("z.qc").isNotNull() & (F.col("z.qc") != ""))
    q = F.ascii(F.col("z.qc")) - 33
    return cyc.groupBy("sample", "mate", "cycle").agg(
        F.count(F.lit(1)).alias("reads"),
        F.avg(q).alias("mean_q"),
        F.avg(F.when(q < 20, 1.0).otherwise(0.0)).alias("low_q_fraction"),
        F.avg(F.when(F.col("z.b").isin("N", "n"), 1.0).otherwise(0.0)).alias("n_fraction"),
    ).select("sample", F.col("mate").cast("int"), F.col("cycle").cast("int"), F.col("reads").cast("long"), "mean_q", "low_q_fraction", "n_fraction")
