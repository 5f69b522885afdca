"""Outcome and point-value labels as native column expressions.

Comparisons are exact: case and white space count, and a null event is a miss.
``when(...).otherwise(...)`` keeps both labels non-null, which a plain cast of the
comparison would not.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MADE_SHOT = "Made Shot"
MISSED_SHOT = "Missed Shot"
TWO_POINTER = "2PT Field Goal"
THREE_POINTER = "3PT Field Goal"
# Points for a made shot by shot type; any other made shot is worth DEFAULT_POINTS.
POINTS_BY_TYPE = {THREE_POINTER: 3}
DEFAULT_POINTS = 2


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def outcome(event: str | Column = "event_type", success: str = MADE_SHOT) -> Column:
    """1 when the event equals ``success`` exactly, otherwise 0 (null included)."""
    return F.when(_col(event) == F.lit(success), F.lit(1)).otherwise(F.lit(0))


def shot_value(
    event: str | Column = "event_type",
    kind: str | Column = "shot_type",
    success: str = MADE_SHOT,
    points: Mapping[str, int] = POINTS_BY_TYPE,
    default: int = DEFAULT_POINTS,
) -> Column:
    """Points scored: ``points[kind]`` for a made shot of a listed kind, ``default`` for
    any other make (unknown or null kind included), 0 for a miss."""
    made = _col(event) == F.lit(success)
    made_points = F.lit(default)
    for name, value in points.items():
        made_points = F.when(_col(kind) == F.lit(name), F.lit(value)).otherwise(made_points)
    return F.when(made, made_points).otherwise(F.lit(0))


def is_three_point(kind: str | Column = "shot_type") -> Column:
    """True when the shot type is exactly the three-point type, null counted false."""
    return F.coalesce(_col(kind) == F.lit(THREE_POINTER), F.lit(False))


def with_labels(df: DataFrame, event: str = "event_type", kind: str = "shot_type") -> DataFrame:
    """Add ``shot_outcome`` and ``shot_value`` integer columns."""
    return df.withColumns(
        {"shot_outcome": outcome(event), "shot_value": shot_value(event, kind)}
    )
