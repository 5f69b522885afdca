"""Ranks and top-k lists with an explicit, total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

# Bits of monotonically_increasing_id that number the rows of a task.
ROW_BITS = 33


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of at most
    k rows per task, so no global sort of ``df`` happens; the rank is numbered over
    those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_within(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], rank: str = "rank"
) -> DataFrame:
    """Number rows 1.. within each partition under ``order``.

    Meant for small per-group tables such as model coefficients, where every
    partition holds one model's slots.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int"))


def number_rows(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``at``, the place of each row from 0 in the order of some columns, without gaps.

    The rows are sorted across all tasks; only the number of rows of each task is summed up.
    """
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(in_order.withColumn("at", F.monotonically_increasing_id()), name)
    task = F.shiftright("at", ROW_BITS)
    sizes = placed.groupBy(task.alias("task")).count()
    before = F.sum("count").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("task", F.coalesce(before, F.lit(0)).alias("before"))
    at = F.col("before") + F.col("at").bitwiseAND(F.lit(2**ROW_BITS - 1))
    return placed.withColumn("task", task).join(F.broadcast(starts), "task").withColumn("at", at).drop("task", "before")
