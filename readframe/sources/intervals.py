"""Interval lists (``contig:start-end`` or ``contig:pos`` per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INTERVAL = r"^(.+):([0-9]+)(-([0-9]+))?$"


def _parsed(lines: DataFrame) -> DataFrame:
    lines = lines.dropDuplicates(["file", "line_no"])
    text = F.regexp_replace(F.col("line"), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    parsed = lines.select("file", "line_no", "line", text.alias("text")).where(
        (F.length("text") > 0) & ~F.col("text").startswith("#")
    )
    start = F.regexp_extract("text", _INTERVAL, 2).try_cast("long")
    end_text = F.regexp_extract("text", _INTERVAL, 4)
    end = F.when(end_text == "", start).otherwise(end_text.try_cast("long"))
    parsed = parsed.select(
        "file", "line_no", "line",
        F.when(F.col("text").rlike(_INTERVAL), F.regexp_extract("text", _INTERVAL, 1)).alias("contig"),
        start.alias("start"), end.alias("end"),
    )
    ok = F.col("contig").isNotNull() & F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("end") >= F.col("start"))
    return parsed.withColumn("ok", F.coalesce(ok, F.lit(False)))


def read_intervals(lines: DataFrame) -> DataFrame:
    """``(file, line_no, contig, start, end)``; comments and blank lines skipped."""
    return _parsed(lines).where("ok").select("file", F.col("line_no").cast("long"), "contig", "start", "end")


def bad_interval_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither intervals, comments nor blank."""
    return _parsed(lines).where(~F.col("ok")).select("file", "line_no", "line")


def interval_text(contig="contig", start="start", end="end") -> F.Column:
    """``contig:start-end``, or ``contig:start`` for a single base."""
    return F.when(
        F.col(start) == F.col(end), F.format_string("%s:%d", F.col(contig), F.col(start))
    ).otherwise(F.format_string("%s:%d-%d", F.col(contig), F.col(start), F.col(end)))
