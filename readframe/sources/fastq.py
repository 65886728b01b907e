"""Sample sheets and FASTQ records to typed reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READ_COLUMNS = ["sample", "mate", "read_index", "qname", "seq", "qual"]


def trim_ws(c):
    """Trim spaces, tabs, carriage returns and newlines at both ends."""
    return F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def read_sample_sheet(lanes: DataFrame) -> DataFrame:
    """``(sample, r1_path, r2_path)``, trimmed, exact repeats once."""
    return lanes.select(
        trim_ws(F.col("lane")).alias("sample"),
        trim_ws(F.col("r1_file")).alias("r1_path"),
        trim_ws(F.col("r2_file")).alias("r2_path"),
    ).distinct()


def sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless ``name,R1,R2`` sample sheet file as a lanes table."""
    return spark.read.schema("lane string, r1_file string, r2_file string").csv(path, header=False)


def lane_files(lanes: DataFrame) -> DataFrame:
    """``(file, sample, mate)`` for every file a sheet line names."""
    sheet = read_sample_sheet(lanes)
    return (
        sheet.select(F.col("r1_path").alias("file"), "sample", F.lit(1).alias("mate"))
        .unionByName(sheet.select(F.col("r2_path").alias("file"), "sample", F.lit(2).alias("mate")))
        .distinct()
    )


def clean_qname(header) -> F.Column:
    """Header without '@', cut at the first space or tab, final /1 or /2 removed."""
    name = F.regexp_extract(header, r"^@?([^ \t]*)", 1)
    return F.regexp_replace(name, r"/[12]$", "")


def malformed_reason(c=F.col) -> F.Column:
    return (
        F.when(~F.col("header").startswith("@"), F.lit("header"))
        .when(F.col("plus").isNull() | ~F.col("plus").startswith("+"), F.lit("plus"))
        .when(F.col("qual").isNull(), F.lit("no_qual"))
        .when(F.length("qual") != F.length("seq"), F.lit("length"))
    )


def _labelled_records(records: DataFrame, lanes: DataFrame) -> DataFrame:
    """Records of sheet files, one per (file, record_no), with lane, mate and problem."""
    distinct = records.dropDuplicates(["file", "record_no"])
    # The file table has two rows per sheet line; Spark broadcasts it when its size allows.
    return distinct.join(lane_files(lanes), "file").withColumn("reason", malformed_reason())


def read_fastq(records: DataFrame, lanes: DataFrame, raw: bool = False) -> DataFrame:
    """Valid reads: ``(sample, mate, read_index, qname, seq, qual)``, bytes unchanged.

    With ``raw`` the record's ``header`` and ``plus`` lines follow.
    """
    rec = _labelled_records(records, lanes).where(F.col("reason").isNull())
    return rec.select(
        "sample",
        F.col("mate").cast("int").alias("mate"),
        F.col("record_no").cast("long").alias("read_index"),
        clean_qname(F.col("header")).alias("qname"),
        "seq",
        "qual",
        *(["header", "plus"] if raw else []),
    )


def read_lane_records(records: DataFrame) -> DataFrame:
    """Valid reads, as :func:`read_fastq` gives them, of records that name their lane and mate themselves."""
    valid = records.dropDuplicates(["lane", "mate", "record_no"]).where(malformed_reason().isNull())
    return valid.select(
        F.col("lane").alias("sample"), F.col("mate").cast("int"), F.col("record_no").cast("long").alias("read_index"), clean_qname(F.col("header")).alias("qname"), "seq", "qual"
    )


def quarantined_records(records: DataFrame, lanes: DataFrame) -> DataFrame:
    """Malformed records set aside: ``(sample, mate, file, record_no, reason)``."""
    rec = _labelled_records(records, lanes).where(F.col("reason").isNotNull())
    return rec.select("sample", F.col("mate").cast("int").alias("mate"), "file", "record_no", "reason")


def fastq_text_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """FASTQ text files (plain or gzip) as a table of records.

    Records are found by line number (four lines each), never by the '@'
    marker, since quality lines may begin with '@'.
    """
    from readframe.sources.text import read_numbered_lines

    lines = read_numbered_lines(spark, paths)
    lines = lines.withColumn("file", F.regexp_extract("file", r"([^/]*)$", 1))
    lines = lines.withColumn("record_no", F.floor((F.col("line_no") - 1) / 4)).withColumn(
        "k", ((F.col("line_no") - 1) % 4).cast("int")
    )
    grouped = lines.groupBy("file", "record_no").agg(
        F.max(F.when(F.col("k") == 0, F.col("line"))).alias("header"),
        F.max(F.when(F.col("k") == 1, F.col("line"))).alias("seq"),
        F.max(F.when(F.col("k") == 2, F.col("line"))).alias("plus"),
        F.max(F.when(F.col("k") == 3, F.col("line"))).alias("qual"),
    )
    return grouped.select("file", F.col("record_no").cast("long"), "header", "seq", "plus", "qual")
