"""Penalized logistic and linear models fitted with MLlib on collapsed feature cells.

A model of categorical features depends on the data only through the distinct
(features, label) combinations and how many rows hold each. The fits therefore run
MLlib on the table of :func:`cohortlens.operators.features.cells` with its counts as
``weightCol``: the objective is exactly the per-row one, and each solver iteration
reads a few thousand rows however many billion events lie behind them.

Each slot is divided by its own standard deviation over the rows before the fit:

- logistic: penalty ``(reg/2) * sum (s_j * beta_j)^2`` with ``s_j`` the sample
  standard deviation, fitted with ``standardization=False`` on the scaled slots;
- linear: the MLlib objective with standardization on the scaled slots, which have
  unit population deviation, giving
  ``(1/2n) sum r^2 + reg*mix*sum s_j|beta_j| + reg*(1-mix)/(2*sigma_y) * sum s_j^2 beta_j^2``.

Scaling by the exact row-level deviations keeps the penalty independent of how rows
are grouped into cells, and a slot that is constant over the rows gets coefficient 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.features import CategoryEncoder, level_counts

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType(), False),
        T.StructField("coefficient", T.DoubleType(), False),
    ]
)
INTERCEPT_NAME = "(intercept)"


@dataclass(frozen=True)
class FittedModel:
    """Coefficients in slot order, in the units of the 0/1 indicators.

    ``model`` is the MLlib model itself, whose features are the indicators times ``scales``.
    """

    kind: str
    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    n_rows: int
    scales: tuple[float, ...] = field(default=(), repr=False)
    model: Model | None = field(default=None, repr=False, compare=False)

    def coefficient_rows(self, with_intercept: bool = False) -> list[tuple[str, float]]:
        rows = list(zip(self.features, self.coefficients))
        if with_intercept:
            rows.append((INTERCEPT_NAME, self.intercept))
        return rows

    def coefficients_frame(self, spark: SparkSession, with_intercept: bool = True) -> DataFrame:
        return spark.createDataFrame(self.coefficient_rows(with_intercept), COEFFICIENT_SCHEMA)


def _stats_from_counts(encoder: CategoryEncoder, by_level: dict) -> tuple[int, list[int]]:
    first = encoder.columns[0]
    n = sum(v for (c, _), v in by_level.items() if c == first)
    active = [by_level.get((c, level), 0) for _, c, level, _ in encoder.slot_list()]
    return n, active


def _slot_stats(cells: DataFrame, encoder: CategoryEncoder, weight: str) -> tuple[int, list[int]]:
    """Row count and, per slot, rows where it is set; one small aggregation of ``cells``."""
    rows = level_counts(cells, encoder.columns, weight).collect()
    return _stats_from_counts(encoder, {(r["column"], r["level"]): int(r["n_rows"]) for r in rows})


def slot_stats_by_group(cells: DataFrame, encoder: CategoryEncoder, group: str, weight: str = "n") -> dict:
    """Per value of ``group``: (row count, rows per slot), all from one aggregation of ``cells``."""
    pairs = cells.select(
        F.col(group),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"), F.col(weight).alias("w"))
                    for c in encoder.columns
                ]
            )
        ),
    )
    rows = pairs.groupBy(group, "column", "level").agg(F.sum("w").alias("n_rows")).collect()
    by_group: dict = {}
    for r in rows:
        by_group.setdefault(r[group], {})[(r["column"], r["level"])] = int(r["n_rows"])
    return {g: _stats_from_counts(encoder, counts) for g, counts in by_group.items()}


def _scales(n: int, active: Sequence[int], sample: bool) -> list[float]:
    """1/s_j per slot, or 0 for a slot that is constant over the rows."""
    out = []
    for c in active:
        p = c / n
        var = p * (1.0 - p)
        if sample:
            var = var * n / (n - 1) if n > 1 else 0.0
        out.append(1.0 / math.sqrt(var) if var > 0 else 0.0)
    return out


def _require_rows(n: int, what: str) -> None:
    if n == 0:
        raise ValueError(f"cannot fit {what}: the selected rows are empty")


def _named(encoder: CategoryEncoder, raw: Sequence[float], scales: Sequence[float]) -> tuple[float, ...]:
    """Coefficients in indicator units, checked to pair one to one with the slot names."""
    if len(raw) != encoder.n_slots or len(scales) != encoder.n_slots:
        raise AssertionError(f"model has {len(raw)} coefficients for {encoder.n_slots} named slots")
    return tuple(float(b) * s for b, s in zip(raw, scales))


def fit_logistic(
    cells: DataFrame,
    encoder: CategoryEncoder,
    label: str = "shot_outcome",
    weight: str = "n",
    reg: float = 0.1,
    max_iter: int = 20,
    tol: float = 1e-6,
    what: str = "the logistic model",
    stats: tuple[int, list[int]] | None = None,
) -> FittedModel:
    """L2 logistic regression of a 0/1 ``label`` on the encoded slots.

    Minimizes mean log loss + (reg/2) * sum_j (s_j * beta_j)^2, s_j the sample
    standard deviation of slot j over the rows; the intercept is not penalized.
    """
    n, active = stats if stats is not None else _slot_stats(cells, encoder, weight)
    _require_rows(n, what)
    scales = _scales(n, active, sample=True)
    data = cells.select(
        encoder.vector_expr(scales).alias("features"),
        F.col(label).cast("double").alias("label"),
        F.col(weight).cast("double").alias("weight"),
    )
    model = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        regParam=reg,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    ).fit(data)
    beta = _named(encoder, model.coefficients.toArray(), scales)
    return FittedModel("logistic", tuple(encoder.feature_names), beta, float(model.intercept), n, tuple(scales), model)


def fit_linear(
    cells: DataFrame,
    encoder: CategoryEncoder,
    label: str = "shot_value",
    weight: str = "n",
    reg: float = 0.1,
    mix: float = 0.0,
    max_iter: int = 100,
    tol: float = 1e-10,
    what: str = "the linear model",
    stats: tuple[int, list[int]] | None = None,
) -> FittedModel:
    """Elastic-net linear regression (ridge when ``mix`` is 0) of ``label`` on the slots.

    Uses MLlib's weighted normal-equation solver, exact for ridge and iterative
    (OWL-QN) once ``mix`` adds an L1 term.
    """
    n, active = stats if stats is not None else _slot_stats(cells, encoder, weight)
    _require_rows(n, what)
    scales = _scales(n, active, sample=False)
    data = cells.select(
        encoder.vector_expr(scales).alias("features"),
        F.col(label).cast("double").alias("label"),
        F.col(weight).cast("double").alias("weight"),
    )
    model = LinearRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        regParam=reg,
        elasticNetParam=mix,
        standardization=True,
        fitIntercept=True,
        solver="normal",
        maxIter=max_iter,
        tol=tol,
    ).fit(data)
    beta = _named(encoder, model.coefficients.toArray(), scales)
    return FittedModel("linear", tuple(encoder.feature_names), beta, float(model.intercept), n, tuple(scales), model)


def group_values(cells: DataFrame, group: str) -> list:
    """Distinct values of ``group`` in ``cells`` (a collapsed, small table), sorted."""
    return sorted(r[0] for r in cells.select(group).distinct().collect())


def fit_by_group(
    cells: DataFrame,
    encoder: CategoryEncoder,
    group: str,
    values: Sequence | None = None,
    **kwargs,
) -> dict:
    """One linear model per value of ``group`` in the shared slot layout.

    Slot statistics for every group come from one aggregation; ``values`` defaults to
    the groups present, and a listed group without rows fails clearly.
    """
    stats = slot_stats_by_group(cells, encoder, group, kwargs.get("weight", "n"))
    values = sorted(stats) if values is None else values
    fits = {}
    for v in values:
        fits[v] = fit_linear(
            cells.where(F.col(group) == F.lit(v)),
            encoder,
            what=f"the model for {group} = {v}",
            stats=stats.get(v, (0, [])),
            **kwargs,
        )
    return fits


def group_coefficients_frame(spark: SparkSession, fits: dict, group: str) -> DataFrame:
    """(group, feature, coefficient) for every model and slot."""
    schema = T.StructType(
        [
            T.StructField(group, T.IntegerType(), False),
            T.StructField("feature", T.StringType(), False),
            T.StructField("coefficient", T.DoubleType(), False),
        ]
    )
    rows = [(int(v), f, c) for v, fit in fits.items() for f, c in fit.coefficient_rows()]
    return spark.createDataFrame(rows, schema)


def group_intercepts_frame(spark: SparkSession, fits: dict, group: str) -> DataFrame:
    """(group, intercept, n_rows) for every model."""
    schema = T.StructType(
        [
            T.StructField(group, T.IntegerType(), False),
            T.StructField("intercept", T.DoubleType(), False),
            T.StructField("n_rows", T.LongType(), False),
        ]
    )
    return spark.createDataFrame([(int(v), f.intercept, f.n_rows) for v, f in fits.items()], schema)


def linear_score(encoder: CategoryEncoder, fit: FittedModel) -> Column:
    """``b + x . beta`` for each row, from the row's categorical values."""
    return encoder.linear_expr(fit.coefficients, fit.intercept)


def group_score(encoder: CategoryEncoder, fits: dict, group: str) -> Column:
    """Each row scored by the model of its own ``group`` value; null for other values."""
    expr = None
    for v, fit in fits.items():
        branch = F.when(F.col(group) == F.lit(v), linear_score(encoder, fit))
        expr = branch if expr is None else expr.when(F.col(group) == F.lit(v), linear_score(encoder, fit))
    return expr


def probability(encoder: CategoryEncoder, fit: FittedModel) -> Column:
    """Logistic probability of class 1."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_score(encoder, fit)))


def predicted_class(prob: Column, threshold: float = 0.5) -> Column:
    """1 when the probability exceeds ``threshold``, else 0."""
    return F.when(prob > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
