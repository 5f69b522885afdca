"""Combining frames: N-way UNION ALL that keeps duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(frames: Sequence[DataFrame], by_name: bool = True, allow_missing: bool = False) -> DataFrame:
    """All rows of all frames, duplicates kept.

    ``by_name`` matches columns by name, so a frame with another column order cannot
    shift values into the wrong column; ``by_name=False`` is the positional union.
    ``allow_missing`` fills columns a frame lacks with nulls.
    """
    if not frames:
        raise ValueError("union_all needs at least one frame")
    if by_name:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)
    return reduce(lambda a, b: a.union(b), frames)
