"""Shards of nearly equal size by histogram sort.

Rows are ordered by a key. Instead of sorting everything to find where shards begin, candidate
boundaries are tried: every round counts the exact bytes below each of them across all partitions
and then tries new ones, taken from the keys between the two closest. Once the boundaries are good
enough, the rows are exchanged once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

# Keys that each open boundary tries per round.
PROBES = 64
# Bytes of rows that one task sorts.
PARTITION_BYTES = 256 << 20
# Comes after every key.
PAST_ALL = "~"


def sort_key(*columns: Column) -> Column:
    """Integers as one string of hex digits that sorts like them, compared from left to right."""
    return F.concat(*[F.lpad(F.hex(c.bitwiseXOR(F.lit(-(2**63)))), 16, "0") for c in columns])


def sizes_below(keys: DataFrame, probes: list[str]) -> list[tuple[int, int]]:
    """Exact bytes and rows with a key below each probe, counted in one pass."""
    borders = np.array(probes, "S")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(borders) + 1, np.int64), np.zeros(len(borders) + 1, np.int64)
        for batch in batches:
            slot = np.searchsorted(borders, np.array(batch.column("key").to_pylist(), "S"), "right")
            np.add.at(size, slot, batch.column("size").to_numpy())
            rows += np.bincount(slot, minlength=len(rows))
        full = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(size[full]), pa.array(rows[full])], ["slot", "size", "n"])

    found = keys.select("key", "size").mapInArrow(run, "slot bigint, size bigint, n bigint")
    totals = np.zeros((len(borders) + 1, 2), np.int64)
    for slot, size, n in found.groupBy("slot").agg(F.sum("size"), F.sum("n")).collect():
        totals[slot] = size, n
    return [(int(a), int(b)) for a, b in np.cumsum(totals, 0)[:-1]]


def try_boundaries(keys: DataFrame, targets: list[int], tolerance: float, group: int, at_first: int) -> dict[str, tuple[int, int]]:
    """Keys with the exact bytes and rows below them, among them a good one for each target.

    ``keys`` has ``key``, ``size`` and ``draw``, a number from 0 to 1 that the key sets. A key is
    good if the bytes below it miss the target by ``tolerance`` at most, or if no key comes closer.
    Each round tries keys from the range around each target, and the beginnings of their groups
    (the first ``group`` characters), which narrows it many times over for any distribution.
    """
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    tried = {"": (0, 0), PAST_ALL: (total, rows)}
    ranges, wanted = {("", PAST_ALL)}, at_first
    while ranges:
        share, last = F.lit(0.0), set()
        for lo, hi in ranges:
            n = tried[hi][1] - tried[lo][1]
            if n <= 2 * wanted:
                last.add((lo, hi))
            inside = (F.col("key") > lo) & (F.col("key") < hi)
            share = F.when(inside, F.lit(1.0 if (lo, hi) in last else wanted / n)).otherwise(share)
        drawn = [r.key for r in keys.filter(F.col("draw") < share).select("key").distinct().collect()]
        new = sorted({k for key in drawn for k in (key, key[:group])} - set(tried))
        if new:
            tried.update(zip(new, sizes_below(keys, new), strict=True))
        ordered = sorted(tried)
        levels = np.array([tried[k][0] for k in ordered])
        before, ranges, wanted = ranges, set(), PROBES
        for target in targets:
            i = int(np.searchsorted(levels, target, "right"))
            if np.abs(levels - target).min() > tolerance and i < len(ordered):
                lo, hi = ordered[i - 1], ordered[i]
                if not any(a <= lo and hi <= b for a, b in last):
                    ranges.add((lo, hi))
        if ranges == before and not new:  # an unlucky draw: take more
            wanted = 4 * PROBES
    return tried


def shard_by_size(
    rows: DataFrame,
    group: Column,
    row_id: Column,
    size: Column,
    shards: int,
    tolerance: float = 0.005,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Deal rows into ``shards`` of nearly equal total ``size`` and number them within each.

    Adds ``shard`` and ``slot`` (from 0, without gaps) to the columns of ``rows``. Rows are ordered
    by ``group``, then ``row_id``, both integers. The rows of a group share a shard unless that
    moves a boundary by more than ``tolerance`` of a shard's size. Sizes count as 0 if null and
    must not be negative; null keys sort as the smallest integer; repeated rows stay together.
    The shards depend on the rows only, not on how they are partitioned. Columns of ``rows``
    named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    lowest = F.lit(-(2**63))
    table = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        sort_key(F.coalesce(group.cast("long"), lowest), F.coalesce(row_id.cast("long"), lowest)).alias("key"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
    )
    draw = F.conv(F.substring(F.md5("key"), 1, 8), 16, 10).cast("double") / 2**32
    table = cut_lineage(table.withColumn("draw", draw), "keys")
    total = table.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    targets = [total * i // shards for i in range(1, shards)]
    allowed = tolerance * total / shards
    tried = try_boundaries(table, targets, allowed, 16, max(PROBES * shards, 2 * total // partition_bytes))

    starts = [""]
    for target in targets:
        off = {k: abs(size - target) for k, (size, _) in tried.items() if k >= starts[-1]}
        between = [k for k in off if off[k] <= allowed and len(k) <= 16]
        starts.append(min(between or off, key=lambda k: (off[k], k)))
    borders = []  # one for each task: key, shard, rows of the shard before it
    for shard, (lo, hi) in enumerate(zip(starts, [*starts[1:], PAST_ALL], strict=True)):
        filled = None
        for k in sorted(k for k in tried if lo <= k < hi):
            if filled is None or tried[k][0] - filled >= partition_bytes:
                borders.append((k, shard, tried[k][1] - tried[lo][1]))
                filled = tried[k][0]
    border_keys = np.array([k for k, _, _ in borders], "S")

    @F.pandas_udf("int")
    def task_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(border_keys, key.to_numpy().astype("S"), "right") - 1)

    tasks = rows.sparkSession.createDataFrame(
        [(i, shard, before) for i, (_, shard, before) in enumerate(borders)], "task int, shard int, before long"
    )
    place = F.row_number().over(Window.partitionBy("task").orderBy("key"))
    placed = table.withColumn("task", task_of("key")).select("row", "task", place.alias("place"))
    return placed.join(F.broadcast(tasks), "task").select("row.*", "shard", (F.col("place") - 1 + F.col("before")).alias("slot"))
