"""Sequence helpers: complements, chromosome groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def complement(seq: str | Column) -> Column:
    """Swap A<->T and C<->G keeping case; other characters stay."""
    return F.translate(_c(seq), "ACGTacgt", "TGCAtgca")


def reverse_complement(seq: str | Column) -> Column:
    return F.reverse(complement(seq))


# The 23 chromosome groups: chr1..chr22 keep their names, the sex and
# mitochondrial chromosomes share group chr23.
AUTOSOMES = [f"chr{i}" for i in range(1, 23)]
GROUP23_CONTIGS = ["chrX", "chrY", "chrM"]
CHROM_GROUPS = AUTOSOMES + ["chr23"]


def chrom_group(contig: str | Column = "contig") -> Column:
    c = _c(contig)
    return F.when(c.isin(AUTOSOMES), c).when(c.isin(GROUP23_CONTIGS), F.lit("chr23"))


def chrom_group_rank(group: str | Column = "chrom_group") -> Column:
    """1..23 for chr1..chr23, for ordering groups naturally."""
    return F.regexp_extract(_c(group), r"^chr([0-9]+)$", 1).cast("int")
