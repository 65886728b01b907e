"""Where jobs keep lineage cuts and stores.

Lineage is cut with ``DataFrame.checkpoint()`` into the shared folder the
cluster names in ``spark.checkpoint.dir``. A session without one (a laptop or
a test) gets a fresh private folder; a cluster setting is never replaced.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name shared storage when running on a cluster")
    # A single-process session may fall back to a private scratch folder.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="readframe-ckpt-"))
    return sc.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    """Folder for stores written by the bundled jobs.

    ``spark.readframe.store`` wins; otherwise a ``readframe-store`` folder
    beside the checkpoints, which is shared storage on a cluster.
    """
    configured = spark.conf.get("spark.readframe.store", None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    parent = base.rsplit("/", 1)[0] if "/" in base else base
    return f"{parent}/readframe-store"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: survives executor loss, unlike a local checkpoint.

    The rows are persisted while the checkpoint is written, so its plan runs
    once rather than once to count and again to write the files; memory
    spills to disk when it is short.
    """
    checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def ship_by_value(module_name: str) -> None:
    """Send a module's Python functions to workers by value.

    Functions that run inside tasks (pandas UDFs, state functions) then work
    even where the package is not installed on the workers.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def stored(df: DataFrame) -> DataFrame:
    """Cuts lineage by writing the rows once as Parquet and reading them back.

    The table lies in a new folder under the checkpoint folder, so its rows
    outlive lost executors. Column names must be distinct.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
