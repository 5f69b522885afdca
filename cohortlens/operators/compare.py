"""Side-by-side comparison of two cohorts' coefficients and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.ranking import rank_within, top_k

COMPARISON_COLUMNS = ["feature", "coef_all_star", "coef_other", "difference"]


def compare_cohorts(
    coefficients: DataFrame,
    slots: DataFrame,
    group: str = "is_all_star",
    a=1,
    b=0,
    a_name: str = "coef_all_star",
    b_name: str = "coef_other",
) -> DataFrame:
    """One row per slot: cohort ``a``'s and ``b``'s coefficient and a - b.

    Names come from the slot table, so a coefficient can never be paired with the
    wrong level; a cohort without a model leaves its column and the difference null.
    """
    def side(value, name):
        return coefficients.where(F.col(group) == F.lit(value)).select(
            "feature", F.col("coefficient").alias(name)
        )

    joined = (
        slots.select("slot", "feature")
        .join(side(a, a_name), "feature", "left")
        .join(side(b, b_name), "feature", "left")
    )
    return joined.select(
        "feature", a_name, b_name, (F.col(a_name) - F.col(b_name)).alias("difference")
    )


def higher_features(comparison: DataFrame) -> DataFrame:
    """Rows whose difference is strictly positive."""
    return comparison.where(F.col("difference") > 0)


def count_higher(comparison: DataFrame) -> DataFrame:
    """One row: the number of strictly positive differences."""
    return comparison.agg(F.count_if(F.col("difference") > 0).alias("n_higher"))


def rank_coefficients(coefficients: DataFrame, group: str = "is_all_star") -> DataFrame:
    """Rank 1.. within each model: larger coefficient first, ties by feature name."""
    ranked = rank_within(
        coefficients, [group], [F.col("coefficient").desc(), F.col("feature").asc()]
    )
    return ranked.select(group, "rank", "feature", "coefficient")


def top_differences(comparison: DataFrame, k: int = 10, by: str = "high") -> DataFrame:
    """The first ``k`` rows by difference: ``high`` (largest), ``low`` (smallest) or
    ``abs`` (largest magnitude, sign kept); null differences last, ties by feature."""
    d = F.col("difference")
    orders = {
        "high": [d.desc_nulls_last(), F.col("feature").asc()],
        "low": [d.asc_nulls_last(), F.col("feature").asc()],
        "abs": [F.abs(d).desc_nulls_last(), F.col("feature").asc()],
    }
    if by not in orders:
        raise ValueError(f"by must be one of {sorted(orders)}")
    return top_k(comparison, orders[by], k).select("rank", *COMPARISON_COLUMNS)
