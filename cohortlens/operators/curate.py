"""Keep the current version of each keyed record: later loads replace earlier ones.

Records that came once stay where they are read. The latest version of the others is a ``max_by``
aggregate, which Spark combines partially inside each task, so repeated copies and hot games shrink
before the shuffle.

A curated table is a folder of batches. An upsert adds the batch's latest versions as a new
part and touches nothing else, so its cost follows the batch. Reading picks the newest version of each
record. A stopped upsert can be run again: versions that arrive twice are equal and count
once. From time to time, ``compact`` writes the current versions to a new table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.repeats import mark_repeated
from cohortlens.sources.tables import SHOT_KEY, SHOT_SCHEMA


def latest_per_key(df: DataFrame, key: Sequence[str] = SHOT_KEY, order: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest ``order``, all columns unchanged.

    Rows equal in key and ``order`` must be equal in every column, as copies are.
    """
    columns = df.columns
    rest = [c for c in columns if c not in key]
    marked = mark_repeated(df, key, "__again")
    again = F.col("__again") | F.col(order).isNull()
    latest = marked.where(again).groupBy(*key).agg(F.max_by(F.struct(*rest), F.col(order)).alias("__latest"))
    return marked.where(~again).select(*columns).unionAll(latest.select(*key, "__latest.*").select(*columns))


def upsert_latest(updates: DataFrame, path: str, batch: str | None = None) -> None:
    """Add the latest versions among ``updates`` to the curated table at ``path``.

    A ``batch`` that is given again replaces what it wrote before; without a name, the
    updates become a batch of their own.
    """
    latest_per_key(updates).write.mode("overwrite").parquet(f"{path}/batch={batch or uuid.uuid4().hex}")


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The current version of every shot in the curated table, which may still be empty."""
    versions = spark.read.schema(SHOT_SCHEMA).option("recursiveFileLookup", True).parquet(path)
    return latest_per_key(versions)


def compact(spark: SparkSession, path: str, new_path: str) -> None:
    """Write the table's current versions as the first batch of a new table at ``new_path``."""
    read_curated(spark, path).write.parquet(f"{new_path}/batch=compacted")
