"""SAM records and header to typed alignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readframe.functions import cigar as cg

ALIGNMENT_COLUMNS = [
    "qname", "flag", "contig", "pos", "mapq", "cigar", "mate_contig", "mate_pos", "tlen",
    "seq", "qual", "read_group", "sample", "library", "platform", "tags",
]

SAM_FIELDS = ["qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual"]


def _star_null(c):
    return F.when(c != "*", c)


def parse_tags(tags) -> F.Column:
    """``NM:i:2`` entries to a map NM -> '2'; the first entry of a name wins."""
    entries = F.transform(
        F.filter(tags, lambda t: t.rlike("^[^:]+:[^:]+:")),
        lambda t: F.named_struct(F.lit("k"), F.get(F.split(t, ":", 3), 0), F.lit("v"), F.get(F.split(t, ":", 3), 2)),
    )
    first = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, 1, i), lambda x: x["k"] == e["k"]),
    )
    return F.map_from_entries(first)


def header_fields(header_lines: DataFrame, record_type: str) -> DataFrame:
    """Header lines of one type (``@SQ``, ``@RG``) as maps of their fields."""
    lines = header_lines.where(F.col("line").startswith(record_type + "\t"))
    fields = F.slice(F.split(F.col("line"), "\t"), 2, 1 << 30)
    kv = F.transform(
        fields, lambda f: F.named_struct(F.lit("k"), F.get(F.split(f, ":", 2), 0), F.lit("v"), F.get(F.split(f, ":", 2), 1))
    )
    first = F.filter(kv, lambda e, i: ~F.exists(F.slice(kv, 1, i), lambda x: x["k"] == e["k"]))
    return lines.select("line_no", F.map_from_entries(first).alias("fields"))


def read_groups(header_lines: DataFrame) -> DataFrame:
    """``(read_group, sample, library, platform)``; the first line of an ID wins."""
    rg = header_fields(header_lines, "@RG").select(
        "line_no",
        F.col("fields")["ID"].alias("read_group"),
        F.struct(
            F.col("fields")["SM"].alias("sample"),
            F.col("fields")["LB"].alias("library"),
            F.col("fields")["PL"].alias("platform"),
        ).alias("v"),
    ).where(F.col("read_group").isNotNull())
    first = rg.groupBy("read_group").agg(F.min_by("v", "line_no").alias("v"))
    return first.select("read_group", "v.sample", "v.library", "v.platform")


def sequence_dictionary(header_lines: DataFrame) -> DataFrame:
    """``(contig, length)`` from ``@SQ`` lines."""
    sq = header_fields(header_lines, "@SQ")
    return sq.select(
        F.col("fields")["SN"].alias("contig"),
        F.col("fields")["LN"].try_cast("long").alias("length"),
        "line_no",
    )


def read_sam(records: DataFrame, header_lines: DataFrame) -> DataFrame:
    """Typed alignments: one row per record, exact repeats kept.

    ``*`` becomes NULL, positions of 0 become NULL, ``=`` in RNEXT becomes the
    record's contig, tags become a map, and the read group's sample, library
    and platform come from the header.
    """
    contig = _star_null(F.col("rname"))
    mate = F.when(F.col("rnext") == "=", F.col("rname")).otherwise(F.col("rnext"))
    aln = records.select(
        F.col("qname"),
        F.col("flag").cast("int").alias("flag"),
        contig.alias("contig"),
        F.when(F.col("pos") != 0, F.col("pos")).cast("long").alias("pos"),
        F.col("mapq").cast("int").alias("mapq"),
        _star_null(F.col("cigar")).alias("cigar"),
        _star_null(mate).alias("mate_contig"),
        F.when(F.col("pnext") != 0, F.col("pnext")).cast("long").alias("mate_pos"),
        F.col("tlen").cast("long").alias("tlen"),
        _star_null(F.col("seq")).alias("seq"),
        _star_null(F.col("qual")).alias("qual"),
        parse_tags(F.col("tags")).alias("tags"),
    ).withColumn("read_group", F.col("tags")["RG"])
    # The read-group table has one row per @RG line; Spark broadcasts it when its size allows.
    out = aln.join(read_groups(header_lines), "read_group", "left")
    return out.select(*ALIGNMENT_COLUMNS)


def sam_text_to_tables(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split numbered SAM text lines into (records, header) tables."""
    header = lines.where(F.col("line").startswith("@")).select("line_no", "line")
    body = lines.where(~F.col("line").startswith("@") & (F.length("line") > 0))
    parts = F.split(F.col("line"), "\t")
    records = body.select(
        F.get(parts, 0).alias("qname"),
        F.get(parts, 1).try_cast("int").alias("flag"),
        F.get(parts, 2).alias("rname"),
        F.get(parts, 3).try_cast("long").alias("pos"),
        F.get(parts, 4).try_cast("int").alias("mapq"),
        F.get(parts, 5).alias("cigar"),
        F.get(parts, 6).alias("rnext"),
        F.get(parts, 7).try_cast("long").alias("pnext"),
        F.get(parts, 8).try_cast("long").alias("tlen"),
        F.get(parts, 9).alias("seq"),
        F.get(parts, 10).alias("qual"),
        F.slice(parts, 12, 1 << 30).alias("tags"),
    )
    return records, header


def alignment_spans(aln: DataFrame) -> DataFrame:
    """Add ``ref_end``, ``query_length`` and ``unclipped_5p``."""
    ok = F.col("cigar").isNotNull() & cg.is_parsable("cigar")
    return aln.withColumns(
        {
            "ref_end": cg.ref_end("pos", "cigar"),
            "query_length": F.when(ok, cg.read_length("cigar").cast("int")),
            "unclipped_5p": cg.unclipped_5p("pos", "cigar", "flag"),
        }
    )
