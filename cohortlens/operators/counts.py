"""Counting reports over labelled shot rows.

Every report is one aggregate: hash aggregation with a partial (map-side) step, so a
hot key such as a single prolific shooter is combined inside each task before the
shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.labels import is_three_point
from cohortlens.operators.ranking import top_k


def row_count(df: DataFrame, out: str = "n_shots") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(out))


def outcome_counts(df: DataFrame, label: str = "shot_outcome") -> DataFrame:
    """One row: rows with label 1 (made) and rows with label 0 (missed)."""
    return df.agg(
        F.count_if(F.col(label) == 1).alias("made"),
        F.count_if(F.col(label) == 0).alias("missed"),
    )


def cohort_sizes(df: DataFrame, cohort: str = "is_all_star", out: str = "n_shots") -> DataFrame:
    """Rows per cohort value."""
    return df.groupBy(cohort).agg(F.count(F.lit(1)).alias(out))


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def outcome_summary(
    df: DataFrame,
    keys: Sequence[str],
    label: str = "shot_outcome",
    value: str = "shot_value",
    rates: bool = False,
) -> DataFrame:
    """Attempts, makes and points per key; optionally make rate and points per attempt."""
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col(label) == 1).alias("makes"),
        F.sum(value).cast("long").alias("points"),
    )
    if rates:
        out = out.withColumns(
            {
                "make_rate": _ratio(F.col("makes"), F.col("attempts")),
                "points_per_attempt": _ratio(F.col("points"), F.col("attempts")),
            }
        )
    return out


def points_per_attempt(df: DataFrame, keys: Sequence[str], value: str = "shot_value") -> DataFrame:
    """Attempts, points and points per attempt per key."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("attempts"), F.sum(value).cast("long").alias("points"))
        .withColumn("points_per_attempt", _ratio(F.col("points"), F.col("attempts")))
    )


def three_point_share(
    df: DataFrame, keys: Sequence[str], kind: str = "shot_type", label: str = "shot_outcome"
) -> DataFrame:
    """Share of three-point attempts and their make rate per key (null without any)."""
    three = is_three_point(kind)
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(three).alias("three_point_attempts"),
            F.count_if(three & (F.col(label) == 1)).alias("three_point_makes"),
        )
        .withColumns(
            {
                "three_point_share": _ratio(F.col("three_point_attempts"), F.col("attempts")),
                "three_point_make_rate": _ratio(
                    F.col("three_point_makes"), F.col("three_point_attempts")
                ),
            }
        )
    )


def player_summary(
    df: DataFrame,
    key: str = "player_id",
    cohort: str = "is_all_star",
    kind: str = "shot_type",
    label: str = "shot_outcome",
    value: str = "shot_value",
) -> DataFrame:
    """Per player: attempts, makes, points, three-point attempts and flagged rows."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col(label) == 1).alias("makes"),
        F.sum(value).cast("long").alias("points"),
        F.count_if(is_three_point(kind)).alias("three_point_attempts"),
        F.count_if(F.col(cohort) == 1).alias("all_star_rows"),
    )


def top_by_points(
    df: DataFrame, key: str = "player_id", value: str = "shot_value", k: int = 10
) -> DataFrame:
    """The ``k`` keys with the most points, ties by ascending key, ranked 1..k.

    The limit after the sort plans as a top-k (TakeOrderedAndProject) over the
    aggregated keys, not a global sort.
    """
    totals = df.groupBy(key).agg(
        F.sum(value).cast("long").alias("points"), F.count(F.lit(1)).alias("attempts")
    )
    ranked = top_k(totals, [F.col("points").desc(), F.col(key).asc()], k)
    return ranked.select("rank", key, "points", "attempts")


def crosstab_counts(df: DataFrame, keys: Sequence[str], out: str = "n_rows") -> DataFrame:
    """Rows per combination of ``keys``, nulls as their own value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def selection_counts(roster: DataFrame, key: str = "player", year: str = "year") -> DataFrame:
    """Distinct years per roster key; repeated records count once."""
    return roster.groupBy(key).agg(F.count_distinct(year).alias("n_seasons"))
