"""Run-scoped Parquet stores and named text outputs.

A store keeps each run under ``run=<name>/version=<stamp>/``, partitioned by
chromosome group. A version counts once Spark's job commit has written its
``_SUCCESS`` marker; readers take the newest committed version of each run.
So a rerun replaces exactly that run, other runs stay untouched, and a write
stopped midway (no marker) is never read. Superseded versions stay on disk
until an operator removes them; nothing here deletes data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return sorted(str(s.getPath().toString()) for s in found) if found else []


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    d = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise IOError(f"could not move {src} to {dst}")


def new_version() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_run(
    df: DataFrame,
    root: str,
    run: str,
    order: tuple[str, ...],
    partition_by: tuple[str, ...] = ("chrom_group",),
) -> str:
    """Write one run's rows as a new version; returns the version folder.

    Rows are range-partitioned on the partition columns and then ``order``,
    so a large group spreads over many tasks instead of landing in one,
    each task writes few group folders, and the files of a group, taken in
    name order, hold its rows in ``order``.
    """
    path = f"{root.rstrip('/')}/run={run}/version={new_version()}"
    keys = [*partition_by, *order]
    out = df.drop("run").repartitionByRange(*keys).sortWithinPartitions(*keys)
    out.write.partitionBy(*partition_by).parquet(path)
    return path


def note_ranges(spark: SparkSession, path: str, partition_col: str = "chrom_group") -> None:
    """Keep with a version which stretch of which contig each of its files holds, for :func:`read_range`."""
    rows = spark.read.parquet(path).groupBy(partition_col, F.col("_metadata.file_name").alias("file"), "contig")
    # Spark takes folders that begin with an underscore for no part of the data.
    rows.agg(F.min("pos").alias("start"), F.max("ref_end").alias("end")).write.parquet(f"{path}/_ranges")


def keep_beside(df: DataFrame, root: str, name: str) -> DataFrame:
    """Store what a job sets aside or reports beside its result; gives it read back.

    Each call writes a new version of ``name``; :func:`latest_beside` reads the
    newest finished one.
    """
    path = f"{root.rstrip('/')}/{name}/version={new_version()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_beside(spark: SparkSession, root: str, name: str) -> DataFrame:
    """What :func:`keep_beside` last stored under ``name``."""
    *_, marker = list_paths(spark, f"{root.rstrip('/')}/{name}/version=*/_SUCCESS")
    return spark.read.parquet(marker.rsplit("/", 1)[0])


def committed_runs(spark: SparkSession, root: str) -> dict[str, str]:
    """Newest committed version folder of every run in the store."""
    latest: dict[str, str] = {}
    for marker in list_paths(spark, f"{root.rstrip('/')}/run=*/version=*/_SUCCESS"):
        vdir = marker.rsplit("/", 1)[0]
        run = vdir.rsplit("/run=", 1)[1].split("/", 1)[0]
        if run not in latest or vdir > latest[run]:
            latest[run] = vdir
    return latest


def read_runs(
    spark: SparkSession,
    root: str,
    schema: str,
    runs: list[str] | None = None,
    groups: list[str] | None = None,
    partition_col: str = "chrom_group",
) -> DataFrame:
    """Rows of the chosen runs and groups; only their files are scanned.

    ``schema`` is the DDL of the stored columns without ``run`` and the
    partition column.
    """
    full_schema = f"{schema}, {partition_col} string"
    empty = spark.createDataFrame([], full_schema).withColumn("run", F.lit(None).cast("string"))
    out = empty
    for run, vdir in sorted(committed_runs(spark, root).items()):
        if runs is not None and run not in runs:
            continue
        if groups is None:
            paths = [vdir]
        else:
            paths = [f"{vdir}/{partition_col}={g}" for g in groups if exists(spark, f"{vdir}/{partition_col}={g}")]
        if not paths:
            continue
        df = spark.read.schema(full_schema).option("basePath", vdir).parquet(*paths)
        out = out.unionByName(df.withColumn("run", F.lit(run)))
    return out


def read_range(
    spark: SparkSession, root: str, schema: str, run: str, contig: str, start: int, end: int | None = None, partition_col: str = "chrom_group"
) -> DataFrame:
    """A run's rows that overlap ``contig:start-end`` (closed; no end: to the contig's end).

    Only files that hold such rows are opened, as :func:`note_ranges` tells, and of
    those only the row groups in question. A version without its notes is searched
    as a whole.
    """
    full_schema = f"{schema}, {partition_col} string"
    overlaps = (F.col("contig") == contig) & ((F.col("pos") <= end) if end is not None else F.col("pos").isNotNull()) & (F.col("ref_end") >= start)
    version = committed_runs(spark, root).get(run)
    paths = [version] if version else []
    if version and exists(spark, f"{version}/_ranges/_SUCCESS"):
        held = spark.read.parquet(f"{version}/_ranges").withColumnsRenamed({"start": "pos", "end": "ref_end"}).where(overlaps)
        paths = [f"{version}/{partition_col}={r[0]}/{r[1]}" for r in held.select(partition_col, "file").collect()]
    if not paths:
        return spark.createDataFrame([], full_schema).withColumn("run", F.lit(run))
    rows = spark.read.schema(full_schema).option("basePath", version).parquet(*paths)
    return rows.where(overlaps).withColumn("run", F.lit(run))
