"""Jobs over stored alignments (SAM records and header)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readframe.functions import flags as fl
from readframe.functions.ordering import rank_within
from readframe.operators import coverage, duplicates, filters, qc
from readframe.operators.bases import attach_reference as _attach_reference
from readframe.operators.bases import base_covariates as _base_covariates
from readframe.operators.bases import explode_bases_view
from readframe.operators.bases import mask_known_sites as _mask_known_sites
from readframe.operators.intervals import overlap_intervals as _overlap_intervals
from readframe.plans.inputs import DEFAULT_RUN, alignments, genome
from readframe.sources import store
from readframe.sources.intervals import read_intervals
from readframe.sources.sam import ALIGNMENT_COLUMNS, alignment_spans as _spans
from readframe.sources.tables import table
from readframe.workspace import store_root, stored
from readframe.plans.sql_fragments import ALIGNMENTS_CTE, BAD_CIGAR_EXPR, WALK_CTE


def read_sam(spark: SparkSession, root: str) -> DataFrame:
    return alignments(spark, root)


def filter_mapped(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_mapped(alignments(spark, root))


def filter_mapq(spark: SparkSession, root: str, min_mapq: int = 10) -> DataFrame:
    return filters.filter_mapq(alignments(spark, root), min_mapq)


def filter_contigs(spark: SparkSession, root: str, names=("chrX", "chrY", "chrM")) -> DataFrame:
    return filters.filter_contigs(alignments(spark, root), names)


def filter_region(spark: SparkSession, root: str, contig: str = "chr1", start: int = 10000, end: int | None = 20000) -> DataFrame:
    return filters.filter_region(alignments(spark, root), contig, start, end)


def filter_bad_cigar(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_bad_cigar(alignments(spark, root))


def filter_callable(spark: SparkSession, root: str, profile: str = "genotyper") -> DataFrame:
    return filters.filter_callable(alignments(spark, root), profile)


def validate_alignments(spark: SparkSession, root: str, stringency: str = "lenient") -> DataFrame:
    return filters.validate_alignments(alignments(spark, root), table(spark, root, "sam_header"), stringency)


def assign_chrom_group(spark: SparkSession, root: str) -> DataFrame:
    return filters.add_chrom_group(alignments(spark, root))


def assign_regions(spark: SparkSession, root: str, size: int = 1000, mode: str = "start") -> DataFrame:
    return filters.assign_regions(alignments(spark, root), size, mode)


def decode_flags(spark: SparkSession, root: str) -> DataFrame:
    return fl.decode_flags(alignments(spark, root))


def alignment_spans(spark: SparkSession, root: str) -> DataFrame:
    return _spans(alignments(spark, root))


def explode_bases(spark: SparkSession, root: str) -> DataFrame:
    return explode_bases_view(alignments(spark, root))


def attach_reference(spark: SparkSession, root: str) -> DataFrame:
    blocks, _ = genome(spark, root)
    return _attach_reference(alignments(spark, root), blocks)


def mask_known_sites(spark: SparkSession, root: str) -> DataFrame:
    return _mask_known_sites(explode_bases_view(alignments(spark, root)), table(spark, root, "known_variants"))


def base_covariates(spark: SparkSession, root: str) -> DataFrame:
    return _base_covariates(alignments(spark, root))


def depth(spark: SparkSession, root: str) -> DataFrame:
    return coverage.depth(alignments(spark, root))


def region_manifest(spark: SparkSession, root: str, size: int = 1000) -> DataFrame:
    return coverage.region_manifest(alignments(spark, root), size)


def partition_into_regions(spark: SparkSession, root: str, size: int = 1000, run: str = DEFAULT_RUN) -> DataFrame:
    """Regions with their overlapping mapped reads counted, stored and listed.

    Reads are stored as ``region_alignments`` by run and contig, each in every
    region that it overlaps, in order of region: a region is a stretch of its
    contig's files, not a folder of its own, of which a genome would have millions.
    The manifest is stored as ``region_manifest``.
    """
    aln = alignments(spark, root)
    regions = stored(coverage.region_read_counts(aln, coverage.region_manifest(aln, size), size))
    reads = coverage.in_regions(aln, size).join(regions.select("contig", "region_no", "region_key"), ["contig", "region_no"])
    store.write_run(reads, f"{store_root(spark)}/region_alignments", run, ("region_no", "pos"), ("contig",))
    store.keep_beside(regions.select("region_no", "region_key", F.lit(run).alias("run")), store_root(spark), "region_manifest")
    return regions


def chrom_group_summary(spark: SparkSession, root: str, run: str = DEFAULT_RUN) -> DataFrame:
    return coverage.chrom_group_summary(alignments(spark, root), run)


def coverage_by_region(spark: SparkSession, root: str, size: int = 1000) -> DataFrame:
    _, contigs = genome(spark, root)
    return coverage.coverage_by_region(coverage.depth(alignments(spark, root)), contigs, size)


def contig_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    _, contigs = genome(spark, root)
    aln = alignments(spark, root)
    return coverage.contig_coverage_summary(aln, coverage.depth(aln), contigs)


def alignment_flag_summary(spark: SparkSession, root: str) -> DataFrame:
    return qc.alignment_flag_summary(alignments(spark, root))


def insert_size_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return qc.insert_size_percentiles(alignments(spark, root))


def mark_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.mark_duplicates(alignments(spark, root))


def remove_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Alignments without duplicates; the libraries' metrics are stored as ``duplication_metrics``."""
    marked = stored(duplicates.mark_duplicates(alignments(spark, root)))
    store.keep_beside(duplicates.duplication_metrics(marked), store_root(spark), "duplication_metrics")
    return marked.where(fl.none_set(fl.DUPLICATE))


def duplication_metrics(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.duplication_metrics(stored(duplicates.mark_duplicates(alignments(spark, root))))


def overlap_intervals(spark: SparkSession, root: str, how: str = "inner") -> DataFrame:
    iv = read_intervals(table(spark, root, "interval_lines"))
    return _overlap_intervals(alignments(spark, root), iv, how)


def sort_order(contigs: DataFrame):
    """Sort columns of the coordinate order, after joining ``_rank`` from contigs."""
    return [
        F.asc_nulls_last("_rank"), F.asc_nulls_last("contig"), F.asc_nulls_last("pos"),
        F.asc_nulls_last(F.col("flag").bitwiseAND(16)), F.asc_nulls_last("qname"), F.asc_nulls_last("flag"),
        F.asc_nulls_last("cigar"), F.asc_nulls_last("mapq"), F.asc_nulls_last("mate_contig"),
        F.asc_nulls_last("mate_pos"), F.asc_nulls_last("seq"), F.asc_nulls_last("qual"),
    ]


def with_contig_rank(aln: DataFrame, contigs: DataFrame) -> DataFrame:
    c = contigs.select(F.col("contig").alias("_oc"), F.col("contig_rank").alias("_rank"))
    return aln.join(c, aln["contig"] == c["_oc"], "left").drop("_oc")


def sort_alignments_df(aln: DataFrame, contigs: DataFrame, groups: list[str] = ()) -> DataFrame:
    ranked = rank_within(with_contig_rank(aln, contigs), sort_order(contigs), groups=groups)
    return ranked.drop("_rank")


def sort_alignments(spark: SparkSession, root: str) -> DataFrame:
    _, contigs = genome(spark, root)
    out = sort_alignments_df(alignments(spark, root), contigs)
    return out.select(*ALIGNMENT_COLUMNS, "rank")


def merge_alignments_df(sets: list[DataFrame], contigs: DataFrame) -> DataFrame:
    merged = sets[0]
    for s in sets[1:]:
        merged = merged.unionByName(s)
    grouped = filters.add_chrom_group(merged)
    return sort_alignments_df(grouped, contigs, groups=["chrom_group"])


def merge_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Alignment sets split by read group, merged into one ranked set per group."""
    _, contigs = genome(spark, root)
    aln = alignments(spark, root)
    groups = [r[0] for r in aln.select("read_group").distinct().collect()]
    sets = [aln.where(F.col("read_group").eqNullSafe(F.lit(g))) for g in groups]
    out = merge_alignments_df(sets, contigs)
    return out.select(*ALIGNMENT_COLUMNS, "chrom_group", "rank")


# --- reference SQL (DuckDB) for the tests ----------------------------------

_REF_END = (
    "CASE WHEN cigar IS NOT NULL AND regexp_full_match(cigar, '([0-9]+[MIDNSHP=X])+') "
    "AND NOT regexp_matches(cigar, '(^|[MIDNSHP=X])0+[MIDNSHP=X]') "
    "THEN pos + COALESCE(list_sum(list_transform(regexp_extract_all(cigar, '([0-9]+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))), 0) - 1 "
    "ELSE pos END"
)

# Reads covering each position, from a per-row CIGAR walk.
DEPTH_SQL = f"""
WITH {ALIGNMENTS_CTE},
walk_src AS (
  SELECT row_number() OVER () AS rid, * FROM aln
  WHERE (flag & 1796) = 0 AND pos IS NOT NULL AND seq IS NOT NULL AND cigar IS NOT NULL AND NOT {BAD_CIGAR_EXPR}
),
{WALK_CTE}
SELECT sample, contig, bpos AS pos, count(*) AS depth FROM m_bases GROUP BY sample, contig, bpos
"""

# Reads per chromosome group, all 23 groups listed.
CHROM_GROUP_SUMMARY_SQL = f"""
WITH {ALIGNMENTS_CTE},
groups AS (SELECT 'chr' || CAST(i AS VARCHAR) AS chrom_group FROM range(1, 24) t(i)),
placed AS (
  SELECT CASE WHEN contig IN ('chrX', 'chrY', 'chrM') THEN 'chr23'
              WHEN regexp_full_match(contig, 'chr([1-9]|1[0-9]|2[0-2])') THEN contig END AS chrom_group
  FROM aln
)
SELECT 'heart' AS run, g.chrom_group, CAST(count(p.chrom_group) AS BIGINT) AS reads
FROM groups g LEFT JOIN placed p ON p.chrom_group = g.chrom_group GROUP BY g.chrom_group
"""

# Flag categories per read group.
ALIGNMENT_FLAG_SUMMARY_SQL = f"""
WITH {ALIGNMENTS_CTE},
f AS (SELECT *, (flag & 2304) = 0 AS prim,
        (flag & 1) <> 0 AND (flag & 12) = 0 AS both_mapped FROM aln)
SELECT read_group, count(*) AS total,
  count(*) FILTER (WHERE flag & 256 <> 0) AS secondary,
  count(*) FILTER (WHERE flag & 2048 <> 0) AS supplementary,
  count(*) FILTER (WHERE flag & 1024 <> 0) AS duplicates,
  count(*) FILTER (WHERE flag & 512 <> 0) AS qc_fail,
  count(*) FILTER (WHERE flag & 4 = 0) AS mapped,
  count(*) FILTER (WHERE prim AND flag & 1 <> 0) AS paired,
  count(*) FILTER (WHERE prim AND flag & 64 <> 0) AS read1,
  count(*) FILTER (WHERE prim AND flag & 128 <> 0) AS read2,
  count(*) FILTER (WHERE prim AND flag & 3 = 3 AND flag & 4 = 0) AS proper,
  count(*) FILTER (WHERE prim AND both_mapped) AS both_mapped,
  count(*) FILTER (WHERE prim AND flag & 9 = 9 AND flag & 4 = 0) AS singletons,
  count(*) FILTER (WHERE prim AND both_mapped AND mate_contig <> contig) AS mate_other_contig,
  count(*) FILTER (WHERE prim AND both_mapped AND mate_contig <> contig AND mapq >= 5) AS mate_other_contig_q5
FROM f GROUP BY read_group
"""

# Covered extent per contig cut into 1,000-base regions.
REGION_MANIFEST_SQL = f"""
WITH {ALIGNMENTS_CTE},
ext AS (
  SELECT contig, max({_REF_END}) AS extent FROM aln
  WHERE flag & 4 = 0 AND contig IS NOT NULL AND pos IS NOT NULL GROUP BY contig
),
r AS (SELECT contig, extent, unnest(range(0, CAST((extent - 1) // 1000 + 1 AS BIGINT))) AS region_no FROM ext WHERE extent >= 1)
SELECT contig, CAST(region_no AS BIGINT) AS region_no, CAST(region_no * 1000 + 1 AS BIGINT) AS start,
  CAST(least((region_no + 1) * 1000, extent) AS BIGINT) AS "end",
  contig || '.bam.' || lpad(CAST(region_no AS VARCHAR), 4, '0') AS region_key
FROM r
"""
