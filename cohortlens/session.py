"""Session-level helpers: shared storage locations, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a join side may have to be broadcast to every executor.
# Dimension-like inputs (roster names, file headers, team lists) stay far below it.
BROADCAST_MAX_ROWS = 1_000_000


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint folder and register it with the SparkContext.

    Raises when none is configured: lineage cuts and streaming state must live on
    storage every executor can reach, so the caller has to name it.
    """
    directory = checkpoint_dir(spark)
    if directory is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage "
            "(for example an HDFS or object-store path) before running this job"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(directory)
    return directory


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for this run's tables and state."""
    return f"{ensure_checkpoint_dir(spark)}/cohortlens/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "stage", compression: str = "snappy") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The returned frame depends only on the written files, so a lost executor re-reads
    them instead of replaying the plan that produced them; unlike an RDD checkpoint of
    an unpersisted plan, the plan runs once. Raises when the session names no checkpoint folder.
    For tables of long texts, ``compression`` "zstd" takes less disk and more time.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; larger inputs keep a shuffle join.

    The count runs one small job. A side above ``max_rows`` is left to the planner,
    where adaptive execution splits skewed keys of the other side.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when its scan yields fewer.

    For CPU-heavy row work (tokenizing text) on inputs stored as a few large files. A
    large table already scans as many splits and is returned unchanged, with no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
