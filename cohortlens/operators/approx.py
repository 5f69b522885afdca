"""Cheap one-pass estimates over large event tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(
    df: DataFrame, by: Sequence[str], column: str, out: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` values per group."""
    return df.groupBy(*by).agg(F.approx_count_distinct(column, rsd).alias(out))


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Greenwald-Khanna quantile estimates per group; each is a value of the column.

    Rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx(F.col(column), list(quantiles), accuracy).alias("__q")
    grouped = df.where(F.col(column).isNotNull()).groupBy(*by).agg(q)
    return grouped.select(*by, *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])


def frequent_values(df: DataFrame, column: str, support: float, out: str = "approx_rows") -> DataFrame:
    """Values held by at least ``support`` of all rows, with their counts.

    Counting every value is one partially aggregated pass and gives exact counts,
    which satisfy any error bound; the total row count enters as a scalar subquery.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(out))
    return counts.where(F.col(out) >= F.lit(support) * total)
