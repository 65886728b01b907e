"""Row filters over typed alignments. Columns and values stay unchanged."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readframe.functions import cigar as cg
from readframe.functions import flags as fl
from readframe.functions.sequence import chrom_group
from readframe.sources.sam import sequence_dictionary


def filter_mapped(aln: DataFrame) -> DataFrame:
    """Keep rows with the unmapped bit clear; a mapped read with an unmapped mate stays."""
    return aln.where(fl.none_set(fl.UNMAPPED))


def filter_mapq(aln: DataFrame, min_mapq: int = 10) -> DataFrame:
    return aln.where(F.col("mapq") >= min_mapq)


def filter_contigs(aln: DataFrame, names: Iterable[str]) -> DataFrame:
    return aln.where(F.col("contig").isin(list(names)))


def filter_region(aln: DataFrame, contig: str, start: int, end: int | None = None) -> DataFrame:
    """Rows overlapping ``contig:start-end`` (closed); no end means to the contig's end."""
    re_ = cg.ref_end("pos", "cigar")
    cond = (F.col("contig") == contig) & F.col("pos").isNotNull() & (re_ >= start)
    if end is not None:
        cond = cond & (F.col("pos") <= end)
    return aln.where(cond)


def filter_bad_cigar(aln: DataFrame) -> DataFrame:
    return aln.where(~cg.is_bad("cigar", "seq"))


CALLABLE_MASK = fl.UNMAPPED | fl.SECONDARY | fl.QC_FAIL | fl.DUPLICATE


def callable_condition(profile: str = "genotyper"):
    cond = fl.none_set(CALLABLE_MASK)
    paired = fl.any_set(fl.PAIRED)
    if profile == "pileup":
        cond = cond & ~(paired & fl.none_set(fl.PROPER_PAIR))
    elif profile == "genotyper":
        mate_elsewhere = paired & fl.none_set(fl.MATE_UNMAPPED) & F.coalesce(
            F.col("mate_contig") != F.col("contig"), F.lit(False)
        )
        cond = cond & (F.col("mapq") != 255) & ~mate_elsewhere
    else:
        raise ValueError(f"unknown profile {profile!r}; use 'genotyper' or 'pileup'")
    return cond


def filter_callable(aln: DataFrame, profile: str = "genotyper") -> DataFrame:
    """The callers' implicit read filters; supplementary rows are kept."""
    return aln.where(callable_condition(profile))


VALIDATION_CODES = [
    "bad_cigar", "seq_qual_length", "mapped_without_position", "mate_flags",
    "no_read_group", "unknown_contig", "past_contig_end",
]


def validate_alignments(aln: DataFrame, header_lines: DataFrame, stringency: str = "lenient") -> DataFrame:
    """Label each row with its problems; strict mode fails on the first one."""
    sq = sequence_dictionary(header_lines).groupBy("contig").agg(F.first("length").alias("_sq_len"))
    # One row per @SQ line; Spark broadcasts it when its size allows.
    j = aln.join(sq.withColumnRenamed("contig", "_sq_contig"), F.col("contig") == F.col("_sq_contig"), "left")
    re_ = cg.ref_end("pos", "cigar")
    checks = [
        (cg.is_bad("cigar", "seq"), "bad_cigar"),
        (F.col("seq").isNotNull() & F.col("qual").isNotNull() & (F.length("seq") != F.length("qual")), "seq_qual_length"),
        (fl.none_set(fl.UNMAPPED) & (F.col("contig").isNull() | F.col("pos").isNull()), "mapped_without_position"),
        (fl.none_set(fl.PAIRED) & fl.any_set(fl.PROPER_PAIR | fl.MATE_UNMAPPED | fl.MATE_REVERSE | fl.FIRST | fl.SECOND), "mate_flags"),
        (F.col("read_group").isNull(), "no_read_group"),
        (F.col("contig").isNotNull() & F.col("_sq_contig").isNull(), "unknown_contig"),
        (F.col("_sq_len").isNotNull() & (re_ > F.col("_sq_len")), "past_contig_end"),
    ]
    problems = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for cond, code in checks])
    )
    out = j.select(*[aln[c] for c in aln.columns], problems.alias("problems"))
    if stringency == "strict":
        bad = out.where(F.size("problems") > 0)
        first = bad.select("qname", F.col("problems")[0].alias("code")).limit(1).collect()
        if first:
            raise ValueError(f"invalid alignment {first[0]['qname']}: {first[0]['code']}")
        return out
    if stringency != "lenient":
        raise ValueError(f"unknown stringency {stringency!r}")
    return out


def add_chrom_group(aln: DataFrame) -> DataFrame:
    """Keep rows in the 23 chromosome groups and add ``chrom_group``."""
    return aln.withColumn("chrom_group", chrom_group("contig")).where(F.col("chrom_group").isNotNull())


def assign_regions(aln: DataFrame, size: int = 1000, mode: str = "start") -> DataFrame:
    """Add ``region_no``: by start, or one copy per region the read overlaps."""
    re_ = cg.ref_end("pos", "cigar")
    first = F.floor((F.col("pos") - 1) / size)
    kept = aln.where(F.col("pos").isNotNull() & re_.isNotNull())
    if mode == "start":
        return kept.withColumn("region_no", first.cast("long"))
    if mode == "overlap":
        last = F.floor((re_ - 1) / size)
        # A read without genome bases may end before its start's region, and then overlaps none.
        return kept.withColumn("region_no", F.explode(F.when(last >= first, F.sequence(first.cast("long"), last.cast("long"))).otherwise(F.array().cast("array<long>"))))
    raise ValueError(f"unknown mode {mode!r}")
