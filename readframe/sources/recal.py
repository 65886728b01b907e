"""Base-quality covariate tables as CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECAL_HEADER = "rg,q,cycle,dinuc,obs,mism,qemp"

_INT = r"^-?[0-9]+$"


def _parsed(lines: DataFrame) -> DataFrame:
    lines = lines.dropDuplicates(["file", "line_no"])
    text = F.regexp_replace(F.col("line"), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    p = F.split(F.col("text"), ",", -1)
    data = lines.select("file", "line_no", "line", text.alias("text")).where(
        (F.length("text") > 0) & ~F.col("text").startswith("#") & (F.get(F.split(F.col("text"), ","), 0) != "rg")
    )
    ints_ok = (F.size(p) == 7) & F.aggregate(
        F.array(F.get(p, 1), F.get(p, 2), F.get(p, 4), F.get(p, 5), F.get(p, 6)),
        F.lit(True),
        lambda acc, x: acc & F.coalesce(x.rlike(_INT), F.lit(False)),
    )
    return data.select(
        "file", "line_no", "line",
        F.get(p, 0).alias("read_group"),
        F.get(p, 1).try_cast("int").alias("q"),
        F.get(p, 2).try_cast("int").alias("position"),
        F.get(p, 3).alias("dinuc"),
        F.get(p, 4).try_cast("long").alias("observations"),
        F.get(p, 5).try_cast("long").alias("mismatches"),
        F.get(p, 6).try_cast("int").alias("q_empirical"),
        ints_ok.alias("ints_ok"),
    ).withColumn(
        "ok",
        F.col("ints_ok") & F.col("q").isNotNull() & F.col("position").isNotNull()
        & F.col("observations").isNotNull() & F.col("mismatches").isNotNull() & F.col("q_empirical").isNotNull(),
    )


def read_recal_table(lines: DataFrame) -> DataFrame:
    """``(file, line_no, read_group, q, position, dinuc, observations, mismatches, q_empirical)``."""
    return _parsed(lines).where("ok").select(
        "file", F.col("line_no").cast("long"), "read_group", "q", "position", "dinuc",
        "observations", "mismatches", "q_empirical",
    )


def bad_recal_lines(lines: DataFrame) -> DataFrame:
    return _parsed(lines).where(~F.col("ok")).select("file", "line_no", "line")


def recal_csv_line() -> F.Column:
    return F.concat_ws(
        ",", "read_group", F.col("q").cast("string"), F.col("position").cast("string"), "dinuc",
        F.col("observations").cast("string"), F.col("mismatches").cast("string"), F.col("q_empirical").cast("string"),
    )
