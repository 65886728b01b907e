"""Jobs that write files or stores and return what was written, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readframe.functions import cigar as cg
from readframe.functions import flags as fl
from readframe.functions.sequence import CHROM_GROUPS, chrom_group
from readframe.operators import calls as cl
from readframe.operators import recalibrate
from readframe.operators.reads import reads_of_alignments
from readframe.plans.alignment_jobs import sort_order, with_contig_rank
from readframe.plans.inputs import DEFAULT_RUN, alignments, genome
from readframe.sources import store
from readframe.sources.intervals import bad_interval_lines, interval_text, read_intervals
from readframe.sources.recal import RECAL_HEADER, bad_recal_lines, read_recal_table, recal_csv_line
from readframe.sources.sam import ALIGNMENT_COLUMNS
from readframe.sources.tables import table
from readframe.sources.text import read_numbered_lines
from readframe.sources.writers import read_parts_back, write_named_files, write_ordered_text
from readframe.workspace import store_root, stored

STORED_ALIGNMENT_SCHEMA = (
    "qname string, flag int, contig string, pos bigint, mapq int, cigar string, mate_contig string, "
    "mate_pos bigint, tlen bigint, seq string, qual string, read_group string, sample string, "
    "library string, platform string, tags map<string,string>, ref_end bigint, is_duplicate boolean"
)
STORED_COLUMNS = ALIGNMENT_COLUMNS + ["run", "chrom_group", "ref_end", "is_duplicate"]


def _out_dir(spark: SparkSession, kind: str) -> str:
    return f"{store_root(spark)}/{kind}/version={store.new_version()}"


# --- alignment store -------------------------------------------------------

def write_alignments_df(spark: SparkSession, aln: DataFrame, run: str, root: str | None = None) -> DataFrame:
    """Store a run's alignments by chromosome group; return the whole store read back.

    Rows without a group are counted by contig in ``ungrouped_alignments``.
    """
    root = root or f"{store_root(spark)}/alignments"
    rows = aln.withColumns(
        {
            "chrom_group": chrom_group("contig"),
            "ref_end": cg.ref_end("pos", "cigar"),
            "is_duplicate": fl.any_set(fl.DUPLICATE),
        }
    )
    left_out = rows.where(F.col("chrom_group").isNull()).groupBy("contig").agg(F.count("*").alias("rows")).withColumn("run", F.lit(run))
    store.keep_beside(left_out, store_root(spark), "ungrouped_alignments")
    version = store.write_run(rows.where(F.col("chrom_group").isNotNull()), root, run, ("contig", "pos", "qname", "flag"))
    store.note_ranges(spark, version)
    return read_alignments_df(spark, root)


def read_alignments_df(spark: SparkSession, root: str, runs: list[str] | None = None, groups: list[str] | None = None) -> DataFrame:
    df = store.read_runs(spark, root, STORED_ALIGNMENT_SCHEMA, runs, groups)
    return df.select(*STORED_COLUMNS)


def write_alignments(spark: SparkSession, root: str, run: str = DEFAULT_RUN) -> DataFrame:
    return write_alignments_df(spark, alignments(spark, root), run)


def read_alignments(spark: SparkSession, root: str, run: str = DEFAULT_RUN, groups=("chr1", "chr23")) -> DataFrame:
    """Write this folder's alignments for ``run``, then scan only the chosen groups back."""
    store_dir = f"{store_root(spark)}/alignments"
    write_alignments_df(spark, alignments(spark, root), run, store_dir)
    return read_alignments_df(spark, store_dir, [run], list(groups))


def read_stored_region(spark: SparkSession, root: str, run: str = DEFAULT_RUN, contig: str = "chr1", start: int = 10000, end: int | None = 20000) -> DataFrame:
    """Write this folder's alignments for ``run``, then read a range of the genome back from the files that hold it."""
    store_dir = f"{store_root(spark)}/alignments"
    write_alignments_df(spark, alignments(spark, root), run, store_dir)
    return store.read_range(spark, store_dir, STORED_ALIGNMENT_SCHEMA, run, contig, start, end).select(*STORED_COLUMNS)


# --- FASTQ text ------------------------------------------------------------

def alignments_to_fastq(spark: SparkSession, root: str) -> DataFrame:
    """Reads of the alignments as they were sequenced, also written as FASTQ.

    Each read group has two files, with mates in the same order; reads outside
    pairs have one of their own. A file is a folder of gzip parts, which in name
    order make up the file.
    """
    reads = stored(reads_of_alignments(alignments(spark, root)))
    group = F.coalesce("read_group", F.lit("no_read_group"))
    name = F.when(F.col("record_no").isNull(), F.lit("unpaired.fastq")).otherwise(F.concat(group, F.lit("_R"), F.col("mate").cast("string"), F.lit(".fastq")))
    lines = reads.select(
        name.alias("file"), "record_no", "qname", F.concat_ws("\n", F.concat(F.lit("@"), "qname"), "seq", F.lit("+"), "qual").alias("line")
    )
    order = ("file", "record_no", "qname")
    lines.repartitionByRange(*order).sortWithinPartitions(*order).select("file", "line").write.partitionBy("file").option("compression", "gzip").text(_out_dir(spark, "fastq"))
    return reads


# --- SAM text --------------------------------------------------------------

def sam_tags_text(tags) -> F.Column:
    entries = F.array_sort(F.map_entries(tags))
    typed = F.transform(
        entries,
        lambda e: F.concat(e["key"], F.when(e["value"].rlike("^-?[0-9]+$"), F.lit(":i:")).otherwise(F.lit(":Z:")), e["value"]),
    )
    return F.array_join(typed, "\t")


def sam_line() -> F.Column:
    def txt(c):
        return F.coalesce(F.col(c), F.lit("*"))

    def num(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("string")

    mate = F.when(F.col("mate_contig").isNotNull() & (F.col("mate_contig") == F.col("contig")), F.lit("=")).otherwise(txt("mate_contig"))
    fields = [
        txt("qname"), F.col("flag").cast("string"), txt("contig"), num("pos"), F.col("mapq").cast("string"), txt("cigar"),
        mate, num("mate_pos"), F.coalesce(F.col("tlen"), F.lit(0)).cast("string"), txt("seq"), txt("qual"),
    ]
    base = F.concat_ws("\t", *fields)
    tags = sam_tags_text(F.col("tags"))
    return F.when((F.col("tags").isNotNull()) & (F.size("tags") > 0), F.concat_ws("\t", base, tags)).otherwise(base)


def write_sam_df(spark: SparkSession, aln: DataFrame, contigs: DataFrame, path: str, name: str = "alignments.sam") -> DataFrame:
    """SAM text as ordered parts: header first, alignments in coordinate order."""
    hd = spark.createDataFrame([(0, 0, "@HD\tVN:1.4\tSO:coordinate")], "k1 int, k2 bigint, line string")
    sq = contigs.select(F.lit(1).alias("k1"), F.col("contig_rank").cast("long").alias("k2"), F.format_string("@SQ\tSN:%s\tLN:%d", "contig", "length").alias("line"))
    rg = aln.where(F.col("read_group").isNotNull()).groupBy("read_group").agg(
        F.first("sample", ignorenulls=True).alias("sample"), F.first("library", ignorenulls=True).alias("library"), F.first("platform", ignorenulls=True).alias("platform")
    )
    rg = rg.select(
        F.lit(2).alias("k1"), F.lit(0).cast("long").alias("k2"), F.col("read_group").alias("_rg"),
        F.concat_ws("\t", F.lit("@RG"), F.concat(F.lit("ID:"), "read_group"), F.concat(F.lit("SM:"), F.coalesce("sample", F.lit(""))),
                    F.concat(F.lit("LB:"), F.coalesce("library", F.lit(""))), F.concat(F.lit("PL:"), F.coalesce("platform", F.lit("")))).alias("line"),
    )
    header = hd.unionByName(sq).withColumn("_rg", F.lit(None).cast("string")).unionByName(rg)
    body = with_contig_rank(aln, contigs).withColumn("line", sam_line()).withColumn("k1", F.lit(3)).withColumn("k2", F.lit(0).cast("long"))
    keyed_cols = ["k1", "k2", "_rank", "contig", "pos", "_strand", "qname", "flag", "cigar", "mapq", "mate_contig", "mate_pos", "seq", "qual", "_rg", "line"]
    body = body.withColumn("_strand", F.col("flag").bitwiseAND(16)).withColumn("_rg", F.lit(None).cast("string"))
    header = header.select(
        "k1", "k2", F.lit(None).cast("int").alias("_rank"), F.lit(None).cast("string").alias("contig"), F.lit(None).cast("long").alias("pos"),
        F.lit(None).cast("int").alias("_strand"), F.lit(None).cast("string").alias("qname"), F.lit(None).cast("int").alias("flag"),
        F.lit(None).cast("string").alias("cigar"), F.lit(None).cast("int").alias("mapq"), F.lit(None).cast("string").alias("mate_contig"),
        F.lit(None).cast("long").alias("mate_pos"), F.lit(None).cast("string").alias("seq"), F.lit(None).cast("string").alias("qual"), "_rg", "line",
    )
    lines = header.unionByName(body.select(*keyed_cols))
    order = [F.asc_nulls_last(c) for c in keyed_cols]
    write_ordered_text(lines, path, order)
    return read_parts_back(spark, path, name)


def write_sam(spark: SparkSession, root: str) -> DataFrame:
    _, contigs = genome(spark, root)
    return write_sam_df(spark, alignments(spark, root), contigs, _out_dir(spark, "sam"))


# --- VCF text --------------------------------------------------------------

def qual_text(q) -> F.Column:
    """Fewest plain digits that read back to the same double (106.69, 30, 0.0001, 10000000)."""
    s = q.cast("string")
    # Beyond seven digits the text has an exponent: its digits are moved by hand, since decimals hold only 38.
    parts = [F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", i) for i in range(1, 5)]
    digits, power = F.concat(parts[1], F.regexp_replace(parts[2], "^0$", "")), parts[3].try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    large = F.concat(F.substring(whole, F.lit(1), power + 1), F.when(F.length(whole) > power + 1, F.concat(F.lit("."), F.substr(whole, power + 2))).otherwise(""))
    plain = F.when(power < 0, small).otherwise(large)
    return F.when(q.isNull(), F.lit(".")).when(power.isNotNull(), F.concat(parts[0], plain)).otherwise(F.regexp_replace(s, r"\.0$", ""))


def vcf_record_line() -> F.Column:
    def t(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("."))

    return F.concat_ws(
        "\t", t("contig"), t("pos"), t("id"), t("ref"), t("alt"), qual_text(F.col("qual")), t("filter"), t("info"),
        t("format"), t("genotype"),
    )


def write_vcf_df(spark: SparkSession, calls: DataFrame, contigs: DataFrame, by_group: bool = False, path: str | None = None) -> DataFrame:
    """One VCF per sample (or per sample and chromosome group); lines read back."""
    path = path or _out_dir(spark, "vcf")
    c = calls if "format" in calls.columns else calls.withColumn("format", F.lit("GT:PL:DP"))
    if by_group:
        c = c.withColumn("chrom_group", chrom_group("contig")).where(F.col("chrom_group").isNotNull())
        c = c.withColumn("name", F.concat(F.col("sample"), F.lit("."), F.col("chrom_group"), F.lit(".vcf")))
        files = c.select("sample", "chrom_group", "name").distinct()
    else:
        c = c.withColumn("name", F.concat(F.col("sample"), F.lit(".vcf")))
        files = c.select("sample", "name").distinct()
    ranked = cl.contig_order(c, contigs)
    records = ranked.select(
        "name", F.lit(2).alias("k1"), F.coalesce("_rank", F.lit(2**31 - 1)).cast("long").alias("k2"), F.col("contig").alias("k3"),
        F.col("pos").alias("k4"), F.col("ref").alias("k5"), F.col("alt").alias("k6"), vcf_record_line().alias("line"),
    )
    # The contig dictionary is bounded by the genome, so the shared header is built once as text.
    contig_rows = contigs.orderBy("contig_rank").select("contig", "length").collect()
    shared = "\n".join(["##fileformat=VCFv4.2"] + [f"##contig=<ID={r['contig']},length={r['length']}>" for r in contig_rows])
    heads = files.select(
        "name", F.lit(0).alias("k1"), F.lit(0).cast("long").alias("k2"), F.lit(None).cast("string").alias("k3"),
        F.lit(None).cast("long").alias("k4"), F.lit(None).cast("string").alias("k5"), F.lit(None).cast("string").alias("k6"),
        F.concat(F.lit(shared + "\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t"), F.col("sample")).alias("line"),
    )
    lines = heads.unionByName(records)
    written = write_named_files(lines, path, "name", [F.col(k) for k in ["k1", "k2", "k3", "k4", "k5", "k6"]])
    if not written:
        return spark.createDataFrame([], "file string, line_no bigint, line string")
    back = read_numbered_lines(spark, written)
    return back.select(F.regexp_extract("file", r"([^/]*)$", 1).alias("file"), "line_no", "line")


def write_vcf(spark: SparkSession, root: str, by_group: bool = False) -> DataFrame:
    _, contigs = genome(spark, root)
    calls = cl.concat_variants(table(spark, root, "region_calls"), contigs, keep_format=True)
    return write_vcf_df(spark, calls, contigs, by_group)


# --- FASTA text ------------------------------------------------------------

def write_fasta_df(spark: SparkSession, lines: DataFrame, samples: list[str], contigs: DataFrame, path: str | None = None) -> list[str]:
    """One FASTA file per sample from ``sample, contig, line_no, line``, contigs in genome order; the files' paths."""
    heads = contigs.select(F.explode(F.lit(samples)).alias("sample"), "contig", F.lit(0).cast("long").alias("line_no"), F.concat(F.lit(">"), "contig").alias("line"))
    ranked = cl.contig_order(heads.unionByName(lines), contigs).withColumn("name", F.concat("sample", F.lit(".fa")))
    return write_named_files(ranked, path or _out_dir(spark, "fasta"), "name", ["_rank", "line_no"])


# --- interval lists and covariate tables -----------------------------------

def write_intervals_df(spark: SparkSession, intervals: DataFrame, contigs: DataFrame, path: str, name: str = "targets.intervals") -> DataFrame:
    ranked = cl.contig_order(intervals, contigs)
    lines = ranked.select(F.coalesce("_rank", F.lit(2**31 - 1)).alias("_r"), "contig", "start", "end", interval_text().alias("line"))
    write_ordered_text(lines, path, [F.asc_nulls_last(c) for c in ["_r", "contig", "start", "end"]])
    return read_parts_back(spark, path, name)


def write_intervals(spark: SparkSession, root: str) -> DataFrame:
    _, contigs = genome(spark, root)
    iv = read_intervals(table(spark, root, "interval_lines"))
    return write_intervals_df(spark, iv, contigs, _out_dir(spark, "intervals"))


def read_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    """Parsed intervals; lines that are none are stored as ``bad_interval_lines``."""
    lines = table(spark, root, "interval_lines")
    store.keep_beside(bad_interval_lines(lines), store_root(spark), "bad_interval_lines")
    return read_intervals(lines)


def read_recal_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Parsed covariate counts; lines that are none are stored as ``bad_covariate_lines``."""
    lines = table(spark, root, "covariate_lines")
    store.keep_beside(bad_recal_lines(lines), store_root(spark), "bad_covariate_lines")
    return read_recal_table(lines)


def merged_covariates(spark: SparkSession, root: str) -> DataFrame:
    parsed = read_recal_table_job(spark, root)
    return recalibrate.sort_recal_table(recalibrate.merge_recal_tables(parsed))


def write_recal_table_df(spark: SparkSession, ranked: DataFrame, path: str, name: str = "recal.csv") -> DataFrame:
    head = spark.createDataFrame([(0, RECAL_HEADER)], "rank long, line string")
    lines = head.unionByName(ranked.select(F.col("rank").cast("long"), recal_csv_line().alias("line")))
    write_ordered_text(lines, path, [F.col("rank")])
    return read_parts_back(spark, path, name)


def merge_covariate_files(spark: SparkSession, root: str) -> DataFrame:
    """Partial tables summed per key, written as one sorted CSV; the ranked rows returned."""
    ranked = merged_covariates(spark, root)
    write_recal_table_df(spark, ranked, _out_dir(spark, "recal"))
    return ranked


def write_recal_table(spark: SparkSession, root: str) -> DataFrame:
    return write_recal_table_df(spark, merged_covariates(spark, root), _out_dir(spark, "recal"))


# --- reference SQL (DuckDB) for the tests ----------------------------------

# Interval lines parsed; comments, blanks and bad lines skipped.
READ_INTERVALS_SQL = r"""
WITH l AS (
  SELECT file, line_no, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t
  FROM (SELECT DISTINCT file, line_no, line FROM interval_lines)
),
p AS (
  SELECT file, line_no, regexp_extract(t, '^(.+):([0-9]+)(-([0-9]+))?$', 1) AS contig,
    TRY_CAST(regexp_extract(t, '^(.+):([0-9]+)(-([0-9]+))?$', 2) AS BIGINT) AS start,
    CASE WHEN regexp_extract(t, '^(.+):([0-9]+)(-([0-9]+))?$', 4) = '' THEN TRY_CAST(regexp_extract(t, '^(.+):([0-9]+)(-([0-9]+))?$', 2) AS BIGINT)
         ELSE TRY_CAST(regexp_extract(t, '^(.+):([0-9]+)(-([0-9]+))?$', 4) AS BIGINT) END AS "end"
  FROM l WHERE length(t) > 0 AND NOT starts_with(t, '#') AND regexp_full_match(t, '(.+):([0-9]+)(-([0-9]+))?')
)
SELECT file, line_no, contig, start, "end" FROM p WHERE start IS NOT NULL AND "end" IS NOT NULL AND "end" >= start
"""

_RECAL_ROWS = r"""
l AS (
  SELECT file, line_no, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t
  FROM (SELECT DISTINCT file, line_no, line FROM covariate_lines)
),
d AS (
  SELECT file, line_no, string_split(t, ',') AS f FROM l
  WHERE length(t) > 0 AND NOT starts_with(t, '#') AND split_part(t, ',', 1) <> 'rg'
),
ok AS (
  SELECT file, line_no, f[1] AS read_group, TRY_CAST(f[2] AS INTEGER) AS q, TRY_CAST(f[3] AS INTEGER) AS position, f[4] AS dinuc,
    TRY_CAST(f[5] AS BIGINT) AS observations, TRY_CAST(f[6] AS BIGINT) AS mismatches, TRY_CAST(f[7] AS INTEGER) AS q_empirical
  FROM d WHERE len(f) = 7 AND regexp_full_match(f[2], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+')
    AND regexp_full_match(f[5], '-?[0-9]+') AND regexp_full_match(f[6], '-?[0-9]+') AND regexp_full_match(f[7], '-?[0-9]+')
)"""

# Covariate CSV data lines as typed rows.
READ_RECAL_TABLE_SQL = f"""
WITH {_RECAL_ROWS}
SELECT * FROM ok
"""

# Partial covariate tables summed per key, ranked by q, position, dinuc, read group.
MERGE_COVARIATE_FILES_SQL = f"""
WITH {_RECAL_ROWS},
m AS (
  SELECT read_group, q, position, dinuc, sum(observations) AS observations, sum(mismatches) AS mismatches
  FROM ok GROUP BY read_group, q, position, dinuc
)
SELECT read_group, q, position, dinuc, CAST(observations AS BIGINT) AS observations, CAST(mismatches AS BIGINT) AS mismatches,
  CAST(least(round(-10 * log10((mismatches + 1) / (observations + 1))), 50) AS INTEGER) AS q_empirical,
  row_number() OVER (ORDER BY q, position, dinuc COLLATE "C", read_group COLLATE "C") AS rank
FROM m
"""
