"""Restart-safe outputs for streaming aggregations.

An aggregation in update mode emits, per micro-batch, the groups whose totals changed
with their full running values. Each batch is written to its own folder
``batch_id=<n>``, replacing that folder when a batch is replayed after a restart, so
the log never holds a batch twice. The current table is the last value of each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``<path>/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def read_latest(spark: SparkSession, path: str, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The last written value of every key in the change log at ``path``."""
    log = spark.read.parquet(path)
    values = [c for c in columns if c not in key]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__v"))
    return latest.select(*key, "__v.*").select(*columns)
