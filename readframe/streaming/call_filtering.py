"""Region call files arriving over time become one filtered call set per sample.

Each micro-batch appends its raw calls to a store under the batch's id and
then recomputes, for the samples it touched, the concatenated and filtered
call set from all calls stored so far; each result is a new committed
version of that sample. Neighbour tests therefore always see every region
that has arrived, late regions included, and after the last file the stored
set equals the batch job's result. Batch ids make replays after a restart
overwrite nothing and add nothing: a replayed batch writes a new attempt,
and readers take the newest committed attempt of every batch and sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readframe.operators.calls import filtered_call_set
from readframe.sources import store

CALL_FILE_SCHEMA = (
    "file string, sample string, chrom string, pos bigint, id string, ref string, alt string, qual double, "
    "filter string, info string, format string, genotype string"
)
FILTERED_SCHEMA = (
    "sample string, contig string, pos bigint, id string, ref string, alt string, qual double, filter string, "
    "info string, genotype string, rank bigint"
)


def _latest(spark: SparkSession, pattern: str, group_of) -> list[str]:
    best: dict[str, str] = {}
    for marker in store.list_paths(spark, pattern):
        d = marker.rsplit("/", 1)[0]
        g = group_of(d)
        if g not in best or d > best[g]:
            best[g] = d
    return sorted(best.values())


def raw_calls(spark: SparkSession, state_dir: str) -> DataFrame:
    paths = _latest(spark, f"{state_dir}/raw/batch=*/attempt=*/_SUCCESS", lambda d: d.rsplit("/attempt=", 1)[0])
    if not paths:
        return spark.createDataFrame([], CALL_FILE_SCHEMA)
    return spark.read.schema(CALL_FILE_SCHEMA).parquet(*paths)


def filtered_calls(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current filtered call set: newest committed version of each sample."""
    paths = _latest(spark, f"{state_dir}/filtered/sample=*/version=*/_SUCCESS", lambda d: d.rsplit("/version=", 1)[0])
    if not paths:
        return spark.createDataFrame([], FILTERED_SCHEMA)
    return spark.read.schema(FILTERED_SCHEMA).parquet(*paths)


def _process(spark: SparkSession, state_dir: str, contigs: DataFrame):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{state_dir}/raw/batch={batch_id:010d}/attempt={store.new_version()}")
        touched = [r[0] for r in batch.select("sample").distinct().collect()]
        if not touched:
            return
        allcalls = raw_calls(spark, state_dir).where(F.col("sample").isin(touched))
        kept = filtered_call_set(allcalls, contigs)
        for sample in touched:
            kept.where(F.col("sample") == sample).write.parquet(
                f"{state_dir}/filtered/sample={sample}/version={store.new_version()}"
            )

    return run


def filter_calls_until_caught_up(spark: SparkSession, landing_dir: str, contigs: DataFrame, state_dir: str, checkpoint: str, files_per_batch: int = 4) -> DataFrame:
    """Process every arrived region file, then return the filtered call set."""
    stream = spark.readStream.schema(CALL_FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    q = (
        stream.writeStream.foreachBatch(_process(spark, state_dir, contigs))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return filtered_calls(spark, state_dir)
