"""Uncertainty by drawing whole units (games, say) anew, all draws in one pass.

How often a draw takes a unit is a Poisson number with mean 1 that a hash of unit and draw decides. So
each task weighs the sums of its units for all draws at once, wherever their rows are, and the result
does not depend on how the table is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Chances that a Poisson number with mean 1 is at most 0, 1, 2 and so on.
AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
# Sums that a task holds for all draws before it passes them on.
HELD = 1 << 22
ROWS_AT_ONCE = 2048


def draw_counts(units: np.ndarray, draws: int) -> np.ndarray:
    """How often each draw takes each unit, given by a 64-bit hash. Draw 0 takes every unit once."""
    x = units.astype(np.uint64)[:, None] + np.arange(draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    counts = np.searchsorted(AT_MOST, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53, "right").astype(float)
    counts[:, 0] = 1.0
    return counts


def _numbered(part: pa.RecordBatch, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The place of a row for each combination of ``keys``, and the number of every row's combination."""
    code = np.zeros(part.num_rows, np.int64)
    for k in keys:
        levels = part.column(k).dictionary_encode(null_encoding="encode")
        code = code * len(levels.dictionary) + levels.indices.to_numpy()
    _, first, number = np.unique(code, return_index=True, return_inverse=True)
    return first, number


def _add_rows(batches: Iterable[pa.RecordBatch], keys: list[str], values, width: int) -> Iterator[pa.RecordBatch]:
    """Sum the vectors that ``values`` makes of a batch's rows by their keys."""
    held: dict[tuple, np.ndarray] = {}
    schema = None

    def passed_on() -> pa.RecordBatch:
        columns = [pa.array(c, schema.field(k).type) for c, k in zip(zip(*held), keys, strict=True)]
        totals = pa.ListArray.from_arrays(pa.array(np.arange(len(held) + 1) * width, pa.int32()), pa.array(np.concatenate(list(held.values()))))
        return pa.RecordBatch.from_arrays([*columns, totals], [*keys, "totals"])

    for batch in batches:
        schema = batch.schema
        for lo in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(lo, ROWS_AT_ONCE)
            first, number = _numbered(part, keys)
            rows = np.bincount(number)
            sums = np.add.reduceat(values(part)[np.argsort(number, kind="stable")], np.cumsum(rows) - rows)
            for key, vector in zip(zip(*[part.column(k).take(pa.array(first)).to_pylist() for k in keys]), sums, strict=True):
                if key in held:
                    held[key] += vector
                else:
                    held[key] = vector.copy()
            if len(held) * width > HELD:
                yield passed_on()
                held.clear()
    if held:
        yield passed_on()


def resample(sums: DataFrame, unit: str, by: Sequence[str], draws: int) -> DataFrame:
    """Sums of ``total`` over units drawn with replacement: ``by``, ``draw`` and ``total``.

    ``sums`` has any number of rows for each ``unit`` and combination of ``by``. Draw 0 is the table as it is.
    Each task passes on one vector for each combination; these are added up, and only then is there a row for
    each draw.
    """
    keys, width = list(by), draws + 1
    fields = ", ".join(f"`{k}` {sums.schema[k].dataType.simpleString()}" for k in keys) + ", totals array<double>"

    def by_unit(batch: pa.RecordBatch) -> pa.RecordBatch:
        first, number = _numbered(batch, [*keys, "unit"])
        totals = np.bincount(number, batch.column("total").to_numpy())
        return batch.take(pa.array(first)).set_column(batch.schema.get_field_index("total"), "total", pa.array(totals))

    def weighed(part: pa.RecordBatch) -> np.ndarray:
        units, of_row = np.unique(part.column("unit").to_numpy(), return_inverse=True)
        return draw_counts(units, draws)[of_row] * part.column("total").to_numpy()[:, None]

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _add_rows((by_unit(batch) for batch in batches if batch.num_rows), keys, weighed, width)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _add_rows(batches, keys, lambda part: part.column("totals").flatten().to_numpy().reshape(-1, width), width)

    weighed = sums.select(*keys, F.xxhash64(unit).alias("unit"), F.col("total").cast("double").alias("total")).mapInArrow(weigh, fields)
    # A task can pass on the same combination more than once, and the rows of one are in one task here.
    added = weighed.repartition(*keys).mapInArrow(add, fields)
    return added.select(*keys, F.posexplode("totals").alias("draw", "total")).groupBy(*keys, "draw").agg(F.sum("total").alias("total"))
