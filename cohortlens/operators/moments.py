"""Linear models from cross-products: any number of fits from one aggregation of the rows.

A penalized linear model needs only the sums of products of its variables: constant, label and
slots. Each row sets few slots, so these sums are counted as pairs, for all groups of rows at once.
Sums of disjoint groups add up, which gives training sets that leave a fold out, or all earlier
seasons, without reading rows again. A group's sums make one row, and its model is solved in the
task that holds it. The error on other rows follows from their sums too.

The objective is that of :func:`cohortlens.operators.models.fit_linear`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variables besides the slots, which are numbered from 0.
CONSTANT, LABEL = -2, -1
FIT = "slots array<int>, coefficients array<double>, intercept double, n_rows bigint"
# Rounds of coordinate descent between two attempts to solve for the slots in use, and most rounds.
SWEEPS, MOST_SWEEPS = 10, 10_000


def pair_products(rows: DataFrame, by: Sequence[str], slots: Column, label: Column, weight: Column) -> DataFrame:
    """Each row's products of each two variables (``i`` <= ``j``), not yet added up: ``by``, ``i``, ``j``, ``total``.

    ``slots`` is an array of the distinct slots that a row sets to 1. Pairs that a row does not have are left
    out, as are squares of slots, which equal the slots.
    """
    y, w = label.cast("double"), weight.cast("double")
    entry = lambda i, j, v: F.struct(F.lit(i).cast("int").alias("i"), F.lit(j).cast("int").alias("j"), v.alias("total"))
    own = F.array(entry(CONSTANT, CONSTANT, w), entry(CONSTANT, LABEL, w * y), entry(LABEL, LABEL, w * y * y))
    single = F.flatten(F.transform("_set", lambda s: F.array(entry(CONSTANT, s, w), entry(LABEL, s, w * y))))
    double = F.flatten(F.transform("_set", lambda s: F.transform(F.filter("_set", lambda t: t > s), lambda t: entry(s, t, w))))
    return rows.withColumn("_set", slots).select(*by, F.inline(F.concat(own, single, double)))


def pair_sums(rows: DataFrame, by: Sequence[str], slots: Column, label: Column, weight: Column) -> DataFrame:
    """Sums of :func:`pair_products` per group: ``by``, ``i``, ``j``, ``total``."""
    return pair_products(rows, by, slots, label, weight).groupBy(*by, "i", "j").agg(F.sum("total").alias("total"))


def add_up(sums: DataFrame, by: Sequence[str], name: str = "sums") -> DataFrame:
    """One row for each group, which holds its sums as an array."""
    totals = sums.groupBy(*by, "i", "j").agg(F.sum("total").alias("total"))
    return totals.groupBy(*by).agg(F.collect_list(F.struct("i", "j", "total")).alias(name))


def parts_of(sums: str) -> list[Column]:
    """What the functions on sums below take: both variables and the totals as arrays."""
    return [F.col(f"{sums}.{part}") for part in ("i", "j", "total")]


class Moments(NamedTuple):
    """The sums of a group as a matrix, constant and label first."""

    slots: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, i: np.ndarray, j: np.ndarray, total: np.ndarray, slots: np.ndarray | None = None) -> Moments:
        """With ``slots``, those of the matrix; others are left out."""
        slots = np.unique(j[j >= 0]) if slots is None else slots
        kept = np.isin(j, slots) & (np.isin(i, slots) | (i < 0)) | (j < 0)
        place = lambda v: np.where(v < 0, v + 2, np.searchsorted(slots, v) + 2)
        matrix = np.zeros((len(slots) + 2, len(slots) + 2))
        matrix[place(i[kept]), place(j[kept])] = matrix[place(j[kept]), place(i[kept])] = total[kept]
        matrix[np.arange(2, len(matrix)), np.arange(2, len(matrix))] = matrix[0, 2:]
        return cls(slots, matrix)

    @property
    def rows(self) -> float:
        return self.matrix[0, 0]

    def fit(self, reg: float, mix: float) -> tuple[np.ndarray, float]:
        """Coefficients, 0 for slots that all rows or none have set, and intercept."""
        mean = self.matrix[0] / self.rows
        covariance = self.matrix / self.rows - np.outer(mean, mean)
        scale = np.sqrt(np.maximum(np.diag(covariance), 0))
        counts = self.matrix[0, 2:]
        used = np.flatnonzero((counts > 0) & (counts < self.rows)) + 2
        coefficients, spread = np.zeros(len(self.slots)), scale[1]
        if len(used) and spread > 1e-7 * abs(mean[1]):
            among = covariance[np.ix_(used, used)] / np.outer(scale[used], scale[used])
            solved = minimize(among, covariance[used, 1] / scale[used], reg * mix, reg * (1 - mix) / spread)
            coefficients[used - 2] = solved / scale[used]
        return coefficients, float(mean[1] - mean[2:] @ coefficients)

    def squared_error(self, coefficients: np.ndarray, intercept: float) -> float:
        """The sum of squared errors of a model over the group's rows."""
        error = np.concatenate(([-intercept, 1.0], -coefficients))
        return max(0.0, float(error @ self.matrix @ error))


def minimize(among: np.ndarray, with_label: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """The b that minimizes b'Ab/2 - c'b + l1 |b| + l2/2 b'b.

    Without an L1 term that is one linear system. With it, coordinate descent finds which coefficients
    are not 0 and their signs; they then solve a linear system exactly.
    """
    system = among + l2 * np.eye(len(among))
    if not l1:
        return np.linalg.lstsq(system, with_label, rcond=None)[0]
    b, slope = np.zeros(len(among)), with_label.copy()
    for sweep in range(1, MOST_SWEEPS + 1):
        for k in range(len(b)):
            pull = slope[k] + system[k, k] * b[k]
            new = np.sign(pull) * max(abs(pull) - l1, 0.0) / system[k, k]
            if new != b[k]:
                slope -= system[:, k] * (new - b[k])
                b[k] = new
        if sweep % SWEEPS == 0:
            on = b != 0
            exact = np.zeros(len(b))
            exact[on] = np.linalg.lstsq(system[np.ix_(on, on)], with_label[on] - l1 * np.sign(b[on]), rcond=None)[0]
            if (np.sign(exact) == np.sign(b)).all() and (np.abs(with_label - system @ exact) <= l1 * (1 + 1e-9)).all():
                return exact
    return b


def fit_groups(groups: DataFrame, reg: float, mix: float = 0.0, sums: str = "sums") -> DataFrame:
    """Add ``fit`` (slots, coefficients, intercept, n_rows) to each row of :func:`add_up`.

    Slots that no row of a group sets are missing; those that all rows set have coefficient 0.
    """

    @F.pandas_udf(FIT)
    def fit(i: pd.Series, j: pd.Series, total: pd.Series) -> pd.DataFrame:
        found = []
        for entries in zip(i, j, total, strict=True):
            moments = Moments.of(*entries)
            found.append((moments.slots, *moments.fit(reg, mix), round(moments.rows)))
        return pd.DataFrame(found, columns=["slots", "coefficients", "intercept", "n_rows"])

    return groups.withColumn("fit", fit(*parts_of(sums)))


def tuning_errors(groups: DataFrame, grid: Sequence[tuple[float, float]], train: str = "train", test: str = "test") -> DataFrame:
    """Add ``rmse``, an array: for each (penalty, mix), the error on ``test`` of the model fitted on ``train``."""

    @F.pandas_udf("array<double>")
    def rmse(i: pd.Series, j: pd.Series, total: pd.Series, test_i: pd.Series, test_j: pd.Series, test_total: pd.Series) -> pd.Series:
        found = []
        for known, other in zip(zip(i, j, total, strict=True), zip(test_i, test_j, test_total, strict=True), strict=True):
            moments = Moments.of(*known)
            held_out = Moments.of(*other, slots=moments.slots)
            found.append([np.sqrt(held_out.squared_error(*moments.fit(*point)) / held_out.rows) for point in grid])
        return pd.Series(found)

    return groups.withColumn("rmse", rmse(*parts_of(train), *parts_of(test)))
