"""Evaluation reports as DataFrames: confusion counts, classification and regression metrics.

All functions accept an optional ``weight`` column so they run on collapsed cells (a
row per distinct features/label combination with its count) as well as on rows.
Zero denominators give 0 for classification metrics and null for R squared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import broadcast_if_small, cut_lineage


def _w(weight: str | None) -> Column:
    return F.col(weight).cast("long") if weight else F.lit(1).cast("long")


def confusion_counts(
    scored: DataFrame, label: str = "shot_outcome", predicted: str = "prediction", weight: str | None = None
) -> DataFrame:
    """One row per (actual, predicted) pair in {0,1}^2, including empty pairs.

    ``actual`` is the true label and ``predicted`` the model's class.
    """
    w = _w(weight)
    sums = scored.agg(
        *[
            F.coalesce(
                F.sum(F.when((F.col(label) == a) & (F.col(predicted) == p), w)), F.lit(0)
            ).cast("long").alias(f"c{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    return sums.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("n_rows")
                    )
                    for a in (0, 1)
                    for p in (0, 1)
                ]
            )
        )
    )


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """tp, fp, fn, tn for class 1 with accuracy, precision, recall and F1 (0 on 0/0)."""
    pivot = confusion.agg(
        *[
            F.coalesce(F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n_rows"))), F.lit(0))
            .cast("long")
            .alias(name)
            for name, a, p in (("tp", 1, 1), ("fp", 0, 1), ("fn", 1, 0), ("tn", 0, 0))
        ]
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _safe_ratio(tp, tp + fp)
    recall = _safe_ratio(tp, tp + fn)
    return pivot.select(
        "tp",
        "fp",
        "fn",
        "tn",
        _safe_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _safe_ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    )


def regression_metrics(
    scored: DataFrame,
    by: Sequence[str],
    label: str = "shot_value",
    predicted: str = "prediction",
    weight: str | None = None,
) -> DataFrame:
    """Per group: rmse = sqrt(mean (y - p)^2) and r2 = 1 - SSE/SST (null when SST = 0).

    Rows are first collapsed to distinct (group, label, prediction) with their count,
    then each group's mean label is joined back for the exact SST; no window over a
    whole group is needed, so a large group never sits on one task.
    """
    w = _w(weight)
    collapsed = scored.groupBy(*by, label, predicted).agg(F.sum(w).alias("__w"))
    means = collapsed.groupBy(*by).agg(
        (F.sum(F.col("__w") * F.col(label)) / F.sum("__w")).alias("__mean")
    )
    joined = collapsed.join(broadcast_if_small(means), on=list(by), how="inner")
    err = F.col(label).cast("double") - F.col(predicted)
    dev = F.col(label).cast("double") - F.col("__mean")
    sums = joined.groupBy(*by).agg(
        F.sum(F.col("__w") * err * err).alias("__sse"),
        F.sum(F.col("__w") * dev * dev).alias("__sst"),
        F.sum("__w").alias("__n"),
    )
    return sums.select(
        *by,
        F.sqrt(F.col("__sse") / F.col("__n")).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("__sse"), F.when(F.col("__sst") > 0, F.col("__sst")))).alias("r2"),
    )


def prediction_totals(
    scored: DataFrame,
    by: Sequence[str],
    label: str = "shot_value",
    predicted: str = "prediction",
    weight: str | None = None,
) -> DataFrame:
    """Per group: summed predictions and summed actual labels."""
    w = _w(weight)
    return scored.groupBy(*by).agg(
        F.sum(F.col(predicted) * w).alias("predicted_points"),
        F.sum(F.col(label).cast("long") * w).cast("long").alias("actual_points"),
    )


def threshold_metrics(scored: DataFrame, label: str = "shot_outcome", score: str = "probability", weight: str | None = None) -> DataFrame:
    """One row that judges a score over all thresholds: both areas, the best F1 and a threshold that gives it.

    ``roc_area`` is the share of pairs of a positive and a negative row in which the positive one scores
    higher, ties counting half. ``precision_recall_area`` sums the recall gained at each distinct score,
    from high to low, times the precision so far. Rows count as positive when their score exceeds
    ``best_threshold``. Rows are first counted by score, so those of one score are never split, and scores are
    then summed up in order across all tasks. Without positive rows all values are null, without negative
    ones the first is.
    """
    positive = F.col(label) == 1
    by_score = scored.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("score")).agg(
        F.coalesce(F.sum(F.when(positive, _w(weight))), F.lit(0)).alias("hits"), F.coalesce(F.sum(F.when(~positive, _w(weight))), F.lit(0)).alias("misses")
    )
    falling = by_score.repartitionByRange(F.desc("score")).sortWithinPartitions(F.desc("score"))
    placed = cut_lineage(falling.withColumn("task", F.spark_partition_id()), "scores")
    # Sums of the tasks before, of which there are few, and of the scores before within a task.
    tasks = placed.groupBy("task").agg(F.sum("hits").alias("task_hits"), F.sum("misses").alias("task_misses"), F.max("score").alias("task_score"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = tasks.select(
        "task", F.coalesce(F.sum("task_hits").over(before), F.lit(0)).alias("hits_before"), F.coalesce(F.sum("task_misses").over(before), F.lit(0)).alias("misses_before"),
        F.lead("task_score").over(Window.orderBy("task")).alias("next_task_score"),
        F.sum("task_hits").over(Window.partitionBy()).alias("all_hits"), F.sum("task_misses").over(Window.partitionBy()).alias("all_misses"),
    )
    within = Window.partitionBy("task").orderBy(F.desc("score"))
    steps = placed.join(F.broadcast(starts), "task").select(
        "score", "hits", "misses", "all_hits", "all_misses",
        (F.col("hits_before") + F.sum("hits").over(within)).alias("found"), (F.col("misses_before") + F.sum("misses").over(within)).alias("wrong"),
        F.coalesce(F.lead("score").over(within), "next_task_score", F.col("score") - 1).alias("next_score"),
    )
    f1 = 2 * F.col("found") / (F.col("found") + F.col("wrong") + F.col("all_hits"))
    best = F.max(F.struct(f1.alias("f1"), ((F.col("score") + F.col("next_score")) / 2).alias("threshold")))
    return steps.where("all_hits > 0").agg(
        F.try_divide(F.sum(F.col("misses") * (F.col("found") - F.col("hits") / 2)), F.max(F.col("all_hits") * F.col("all_misses").cast("double"))).alias("roc_area"),
        F.sum(F.col("hits") / F.col("all_hits") * F.col("found") / (F.col("found") + F.col("wrong"))).alias("precision_recall_area"),
        best["f1"].alias("best_f1"), best["threshold"].alias("best_threshold"),
    )
