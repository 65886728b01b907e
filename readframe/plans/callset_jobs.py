"""Jobs over per-region call files and known sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readframe.functions.sequence import chrom_group
from readframe.operators import alleles
from readframe.operators import calls as cl
from readframe.operators.consensus import applicable_changes, consensus_lines
from readframe.operators.intervals import known_indel_targets as _known_indel_targets
from readframe.plans.inputs import DEFAULT_RUN, genome
from readframe.sources import store
from readframe.sources.tables import table
from readframe.sources.vcf import read_vcf as _read_vcf
from readframe.workspace import store_root, stored
from readframe.plans.sql_fragments import GENOME_CTE

CALL_SCHEMA = (
    "sample string, contig string, pos bigint, id string, ref string, alt string, qual double, "
    "filter string, info string, genotype string, rank bigint"
)


def read_vcf(spark: SparkSession, root: str) -> DataFrame:
    return _read_vcf(table(spark, root, "known_variants"))


def concat_variants(spark: SparkSession, root: str) -> DataFrame:
    _, contigs = genome(spark, root)
    return cl.concat_variants(table(spark, root, "region_calls"), contigs)


def filter_variants(spark: SparkSession, root: str) -> DataFrame:
    return cl.filter_variants(concat_variants(spark, root))


def call_qc_summary(spark: SparkSession, root: str) -> DataFrame:
    return cl.call_qc_summary(concat_variants(spark, root), table(spark, root, "known_variants"))


def known_indel_targets(spark: SparkSession, root: str) -> DataFrame:
    _, contigs = genome(spark, root)
    return _known_indel_targets(table(spark, root, "known_variants"), contigs)


def store_calls_df(spark: SparkSession, calls: DataFrame, run: str, root: str | None = None) -> DataFrame:
    """Store a run's calls by chromosome group and return the whole store read back."""
    root = root or f"{store_root(spark)}/calls"
    grouped = calls.withColumn("chrom_group", chrom_group("contig")).where(F.col("chrom_group").isNotNull())
    store.write_run(grouped, root, run, ("sample", "contig", "pos"))
    return store.read_runs(spark, root, CALL_SCHEMA).select(*cl.CALL_COLUMNS, "rank", "run", "chrom_group")


def store_calls(spark: SparkSession, root: str, run: str = DEFAULT_RUN) -> DataFrame:
    return store_calls_df(spark, concat_variants(spark, root), run)


def concat_and_filter_calls(spark: SparkSession, root: str) -> DataFrame:
    """Per-region calls concatenated per sample, filtered, and written as one VCF per sample."""
    from readframe.plans.export_jobs import write_vcf_df

    _, contigs = genome(spark, root)
    kept = cl.filtered_call_set(table(spark, root, "region_calls"), contigs)
    write_vcf_df(spark, kept, contigs, by_group=False)
    return kept


def annotate_known_calls(spark: SparkSession, root: str) -> DataFrame:
    """Every called allele with its known site's id and population frequency."""
    blocks, contigs = genome(spark, root)
    calls = cl.concat_variants(table(spark, root, "region_calls"), contigs)
    return alleles.annotate_known_calls(calls, table(spark, root, "known_variants"), blocks)


def cohort_allele_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Alleles of all samples' filtered calls with carriers and frequency."""
    blocks, contigs = genome(spark, root)
    calls = table(spark, root, "region_calls")
    kept = cl.filter_variants(cl.concat_variants(calls, contigs))
    return alleles.cohort_allele_frequencies(kept, calls.select("sample").distinct().count(), blocks)


def consensus_genome(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's genome with its reliable homozygous calls applied, written as one FASTA file per sample."""
    from readframe.plans.export_jobs import write_fasta_df

    blocks, contigs = genome(spark, root)
    region_calls = table(spark, root, "region_calls")
    kept = cl.filter_variants(cl.concat_variants(region_calls, contigs))
    # One name per subject.
    samples = sorted(row["sample"] for row in region_calls.select("sample").distinct().collect())
    lines = stored(consensus_lines(applicable_changes(kept, blocks), samples, blocks))
    write_fasta_df(spark, lines, samples, contigs)
    return lines


# --- reference SQL (DuckDB) for the tests ----------------------------------

_CONCAT = f"""
{GENOME_CTE},
calls AS (
  SELECT DISTINCT sample, chrom AS contig, pos, NULLIF(id, '.') AS id, ref, alt, qual, NULLIF(filter, '.') AS filter, info, genotype
  FROM region_calls
),
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.sample ORDER BY d.contig_rank NULLS LAST, c.contig COLLATE "C", c.pos,
    c.ref COLLATE "C", c.alt COLLATE "C", c.qual, c.id, c.filter, c.info, c.genotype) AS rank
  FROM calls c LEFT JOIN contig_dict d ON c.contig = d.contig
)"""

# Per-region calls once per sample, in genome order.
CONCAT_VARIANTS_SQL = f"""
WITH {_CONCAT}
SELECT sample, contig, pos, id, ref, alt, qual, filter, info, genotype, rank FROM ranked
"""

# Known indels merged into realignment targets.
KNOWN_INDEL_TARGETS_SQL = f"""
WITH {GENOME_CTE},
ev AS (
  SELECT DISTINCT k.chrom AS contig, k.pos AS start, k.pos + greatest(length(k.ref), 2) - 1 AS "end"
  FROM (SELECT chrom, pos, ref, unnest(string_split(alt, ',')) AS a FROM known_variants) k
  JOIN contig_dict d ON d.contig = k.chrom
  WHERE length(k.a) <> length(k.ref)
),
b AS (
  SELECT *, CASE WHEN max("end") OVER (PARTITION BY contig ORDER BY start, "end" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
     OR start > max("end") OVER (PARTITION BY contig ORDER BY start, "end" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 10 THEN 1 ELSE 0 END AS brk
  FROM ev
),
g AS (SELECT *, sum(brk) OVER (PARTITION BY contig ORDER BY start, "end" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM b)
SELECT contig, min(start) AS start, max("end") AS "end" FROM g GROUP BY contig, grp HAVING max("end") - min(start) + 1 <= 500
"""

# Call-set summary per sample.
CALL_QC_SUMMARY_SQL = f"""
WITH {_CONCAT},
known AS (SELECT DISTINCT chrom AS contig, pos, ref, unnest(string_split(alt, ',')) AS alt FROM known_variants),
c AS (
  SELECT r.*, (regexp_matches(r.info, '(^|;)INDEL(;|=|$)') OR list_bool_or(list_transform(string_split(r.alt, ','), lambda a: length(a) <> length(r.ref)))) AS indel,
    contains(r.alt, ',') AS multi,
    EXISTS (SELECT 1 FROM known k WHERE k.contig = r.contig AND k.pos = r.pos AND k.ref = r.ref AND k.alt = r.alt) AS is_known
  FROM ranked r
),
t AS (
  SELECT *, NOT indel AND NOT multi AND (upper(ref) || upper(alt)) IN ('AG', 'GA', 'CT', 'TC') AS ti, NOT indel AND NOT multi AS bi FROM c
)
SELECT sample, count(*) AS calls, count(*) FILTER (WHERE NOT indel) AS snps, count(*) FILTER (WHERE indel) AS indels,
  count(*) FILTER (WHERE multi) AS multiallelic, count(*) FILTER (WHERE ti) AS transitions,
  count(*) FILTER (WHERE bi AND NOT ti) AS transversions,
  CASE WHEN count(*) FILTER (WHERE bi AND NOT ti) > 0 THEN count(*) FILTER (WHERE ti) / count(*) FILTER (WHERE bi AND NOT ti) END AS ti_tv,
  count(*) FILTER (WHERE starts_with(genotype, '0/1')) AS het, count(*) FILTER (WHERE starts_with(genotype, '1/1')) AS hom_alt,
  count(*) FILTER (WHERE is_known) AS known, count(*) FILTER (WHERE is_known) / count(*) AS known_fraction
FROM t GROUP BY sample
"""
