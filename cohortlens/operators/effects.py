"""Ridge models with a slot for each of very many members, beside slots that all rows share.

Every row belongs to one member, so the members' slots never meet in a row. Given the shared
coefficients, a member's own follows from the member's sums alone. Putting that into the equations of
the shared slots leaves a system of their size, whatever the number of members. The sums for it are
added up inside the tasks.

The objective is that of :func:`cohortlens.operators.models.fit_linear` with a mix of 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.moments import CONSTANT, LABEL, Moments, pair_sums
from cohortlens.session import cut_lineage

SUMS = "i int, j int, total double"


class Effects(NamedTuple):
    """``members`` has each member's ``n_rows`` and ``effect``; the arrays hold the same for shared slots."""

    members: DataFrame
    slots: np.ndarray
    n_rows: np.ndarray
    effects: np.ndarray


def collect_moments(sums: DataFrame, slots: np.ndarray | None = None) -> Moments:
    """Sums of products of the shared slots; their number bounds what is collected."""
    found = sums.select("i", "j", "total").toPandas()
    return Moments.of(*(found[c].to_numpy() for c in ("i", "j", "total")), slots=slots)


def fit_effects(rows: DataFrame, member: str, slots: Column, label: Column, weight: Column, reg: float) -> Effects:
    """Fit one model with the shared ``slots`` that each row sets and a slot for every ``member``.

    Slots that all rows set have effect 0, and so has every slot if all labels are equal.
    """
    shared = collect_moments(pair_sums(rows, [], slots, label, weight))
    own = cut_lineage(pair_sums(rows, [member], slots, label, weight).filter(F.col("i") == CONSTANT), "member_sums")
    n, matrix, names = float(shared.rows), shared.matrix, shared.slots
    mean = matrix[0, 1] / n if n else 0.0
    spread = np.sqrt(max(matrix[1, 1] / n - mean**2, 0.0)) if n else 0.0
    solvable = bool(spread > 1e-7 * abs(mean))
    penalty = float(reg / spread) if solvable else 0.0
    # What a member's count of rows becomes with the penalty on its slot.
    damped = lambda count: count * (1 + penalty * (1 - count / n))

    def absorbed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(matrix)
        for batch in batches:
            sums = np.zeros((len(batch), len(matrix)))
            for row, (variables, values) in enumerate(zip(batch["j"], batch["total"], strict=True)):
                sums[row, np.where(variables < 0, variables + 2, np.searchsorted(names, variables) + 2)] = values
            sums = sums[sums[:, 0] < n]
            total += sums.T @ (sums / damped(sums[:, :1]))
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "total": total[i, j]})

    coefficients = np.zeros(len(matrix))
    if solvable:
        each = own.groupBy(member).agg(F.collect_list(F.struct("j", "total")).alias("sums")).select("sums.j", "sums.total")
        through_members = each.mapInPandas(absorbed, SUMS).groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
        left = matrix.copy()
        left[through_members["i"], through_members["j"]] -= through_members["total"]
        counts = matrix[0]
        left[np.diag_indices_from(left)] += np.where(np.arange(len(left)) < 2, 0, penalty * counts * (1 - counts / n))
        used = np.concatenate([[0], np.flatnonzero(counts[2:] < n) + 2])
        coefficients[used] = np.linalg.solve(left[np.ix_(used, used)], left[used, 1])

    # The label less what the shared slots explain, summed over a member's rows.
    weights = [(CONSTANT, -float(coefficients[0])), (LABEL, 1.0), *zip(names.tolist(), (-coefficients[2:]).tolist(), strict=True)]
    weights = rows.sparkSession.createDataFrame(weights, "j int, weight double")
    members = own.join(F.broadcast(weights), "j").groupBy(member).agg(
        F.sum(F.when(F.col("j") == CONSTANT, F.col("total"))).alias("n_rows"), F.sum(F.col("total") * F.col("weight")).alias("rest")
    )
    effect = F.when(F.lit(solvable) & (F.col("n_rows") < n), F.col("rest") / damped(F.col("n_rows"))).otherwise(0.0)
    members = members.select(member, F.round("n_rows").cast("long").alias("n_rows"), effect.alias("effect"))
    return Effects(members, names, matrix[0, 2:], coefficients[2:])
