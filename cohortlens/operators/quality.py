"""Row checks for what labelling and encoding need, with reasons for quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.labels import MADE_SHOT, MISSED_SHOT, THREE_POINTER, TWO_POINTER
from cohortlens.operators.features import FEATURE_COLUMNS
from cohortlens.sources.tables import RECORD_KEY


def _not_in(c: str, allowed: Sequence[str]) -> Column:
    return F.col(c).isNull() | ~F.col(c).isin(*allowed)


def shot_faults() -> list[tuple[str, Column]]:
    """(reason, condition) pairs; comparisons are exact, case and spaces included."""
    feature_null = F.lit(False)
    for c in FEATURE_COLUMNS:
        feature_null = feature_null | F.col(c).isNull()
    return [
        ("event_type", _not_in("event_type", [MADE_SHOT, MISSED_SHOT])),
        ("shot_type", _not_in("shot_type", [TWO_POINTER, THREE_POINTER])),
        ("feature_null", feature_null),
        ("player_name_null", F.col("player_name").isNull()),
    ]


def fault_array() -> Column:
    """The array of reasons that apply to a row (empty when it passes)."""
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in shot_faults()])
    return F.filter(reasons, lambda r: r.isNotNull())


def failing_rows(df: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row per distinct (key, reason) with the number of input rows behind it."""
    exploded = df.select(*key, F.explode(fault_array()).alias("reason"))
    return exploded.groupBy(*key, "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def passing_rows(df: DataFrame) -> DataFrame:
    """Rows with no fault, unchanged."""
    return df.where(F.size(fault_array()) == 0)
