"""Per-cohort value models: ridge regression of shot points, comparison and tuning.

One model per cohort in the shared slot layout, fitted on the materialized study
cells. Reports are built from the fitted coefficients (a handful of rows per model)
and from the cells; per-row predictions are lookups of per-level weights.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.cohort import COHORT
from cohortlens.operators.compare import (
    compare_cohorts,
    count_higher,
    higher_features,
    rank_coefficients,
    top_differences,
)
from cohortlens.operators.features import FEATURE_COLUMNS, CategoryEncoder, cells, feature_rows
from cohortlens.operators.metrics import prediction_totals
from cohortlens.operators.metrics import regression_metrics as metrics_by_group
from cohortlens.operators.models import (
    INTERCEPT_NAME,
    fit_by_group,
    fit_linear,
    group_coefficients_frame,
    group_intercepts_frame,
    group_score,
)
from cohortlens.operators.moments import CONSTANT, add_up, fit_groups, pair_products, pair_sums, tuning_errors
from cohortlens.operators.resampling import resample
from cohortlens.plans.prepare import FOLD, SPLIT, StudyCells, flagged_shots, labelled_shots, study_cells
from cohortlens.session import broadcast_if_small, cut_lineage, spread, work_path
from cohortlens.sources.tables import RECORD_KEY

REG = 0.1
COHORTS = (1, 0)
PENALTIES = (0.1, 0.01, 0.001)
MIXES = (0.0, 0.5, 1.0)
# Enough for a standard error within some 3% and quantiles within an eighth of one.
DRAWS = 500


@dataclass(frozen=True)
class CohortModels:
    study: StudyCells
    fits: dict

    def coefficients(self, spark: SparkSession) -> DataFrame:
        return group_coefficients_frame(spark, self.fits, COHORT)

    def comparison(self, spark: SparkSession) -> DataFrame:
        return compare_cohorts(self.coefficients(spark), self.study.encoder.slots(spark), COHORT, 1, 0)

    def scored_cells(self, training: bool | None = None) -> DataFrame:
        cells = self.study.select(training=training)
        return cells.withColumn("prediction", group_score(self.study.encoder, self.fits, COHORT))


def cohort_models(study: StudyCells, training: bool | None = None, require_all: bool = True) -> CohortModels:
    """Fit each cohort's ridge model on its (training) cells.

    With ``require_all`` both cohorts must have rows, else the fit fails with a clear
    message; otherwise only the cohorts present get a model, and comparisons leave the
    missing side null.
    """
    cells = study.select(training=training)
    values = list(COHORTS) if require_all else None
    fits = fit_by_group(cells, study.encoder, COHORT, values=values, label="shot_value", reg=REG, mix=0.0)
    return CohortModels(study, fits)


def _models_over_all_rows(spark: SparkSession, data_dir: str) -> CohortModels:
    return cohort_models(study_cells(spark, data_dir), training=None, require_all=False)


def cohort_ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named ridge coefficients of each cohort's points model over all its feature rows."""
    return _models_over_all_rows(spark, data_dir).coefficients(spark)


def model_intercepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort model's intercept and feature row count."""
    return group_intercepts_frame(spark, _models_over_all_rows(spark, data_dir).fits, COHORT)


def cohort_ridge_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected points of every feature row under its own cohort's model."""
    models = _models_over_all_rows(spark, data_dir)
    rows = feature_rows(flagged_shots(spark, data_dir), FEATURE_COLUMNS)
    score = group_score(models.study.encoder, models.fits, COHORT)
    return rows.select(*RECORD_KEY, COHORT, score.alias("prediction"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R squared of each cohort model over its feature rows."""
    scored = _models_over_all_rows(spark, data_dir).scored_cells()
    return metrics_by_group(scored, [COHORT], "shot_value", "prediction", "n")


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed predicted and actual points per cohort over its feature rows."""
    scored = _models_over_all_rows(spark, data_dir).scored_cells()
    return prediction_totals(scored, [COHORT], "shot_value", "prediction", "n")


def compare_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-star and other coefficients side by side per slot, with their difference."""
    return _models_over_all_rows(spark, data_dir).comparison(spark)


def higher_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots on which all-stars have the higher coefficient."""
    return higher_features(compare_coefficients(spark, data_dir))


def higher_coefficient_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many slots have the higher all-star coefficient."""
    return count_higher(compare_coefficients(spark, data_dir))


def ranked_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort's coefficients ranked from largest to smallest."""
    return rank_coefficients(cohort_ridge_fit(spark, data_dir), COHORT)


def top_differences_high(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten largest all-star minus other differences."""
    return top_differences(compare_coefficients(spark, data_dir), k, "high")


def top_differences_low(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten smallest all-star minus other differences."""
    return top_differences(compare_coefficients(spark, data_dir), k, "low")


def top_differences_abs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten largest differences by magnitude, sign kept: the study's headline."""
    return top_differences(compare_coefficients(spark, data_dir), k, "abs")


def elastic_net_fit(spark: SparkSession, data_dir: str, reg: float = 0.1, mix: float = 0.5) -> DataFrame:
    """Named coefficients and intercept of the pooled points model with an L1 and L2 penalty."""
    study = study_cells(spark, data_dir)
    fit = fit_linear(study.select(), study.encoder, "shot_value", reg=reg, mix=mix)
    return fit.coefficients_frame(spark, with_intercept=True)


@dataclass(frozen=True)
class ValueComparison:
    """Everything the third flow reports, each as a DataFrame."""

    comparison: DataFrame
    metrics: DataFrame
    intercepts: DataFrame
    totals: DataFrame
    top_high: DataFrame
    top_low: DataFrame
    top_abs: DataFrame
    n_higher: DataFrame


def value_comparison(spark: SparkSession, study: StudyCells, k: int = 10) -> ValueComparison:
    """The third flow: per-cohort ridge models on training rows, compared per named slot."""
    models = cohort_models(study, training=True)
    comparison = models.comparison(spark)
    held_out = models.scored_cells(training=False)
    return ValueComparison(
        comparison=comparison,
        metrics=metrics_by_group(held_out, [COHORT], "shot_value", "prediction", "n"),
        intercepts=group_intercepts_frame(spark, models.fits, COHORT),
        totals=prediction_totals(held_out, [COHORT], "shot_value", "prediction", "n"),
        top_high=top_differences(comparison, k, "high"),
        top_low=top_differences(comparison, k, "low"),
        top_abs=top_differences(comparison, k, "abs"),
        n_higher=count_higher(comparison),
    )


def comparison_report(v: ValueComparison) -> DataFrame:
    """The side reports of a comparison as one long table of (report, cohort, rank, name, value).

    Held-out RMSE and R squared, intercepts and training rows, held-out predicted and
    actual points per cohort; the count of higher coefficients; and the top-k lists by
    difference, smallest difference and magnitude.
    """

    def per_cohort(df: DataFrame, report: str, columns: list[str]) -> DataFrame:
        melted = df.select(
            F.col(COHORT).cast("int").alias(COHORT), *[F.col(c).cast("double").alias(c) for c in columns]
        ).unpivot([COHORT], columns, "name", "value")
        return melted.select(
            F.lit(report).alias("report"), COHORT, F.lit(None).cast("int").alias("rank"), "name", "value"
        )

    def top(df: DataFrame, report: str) -> DataFrame:
        return df.select(
            F.lit(report).alias("report"),
            F.lit(None).cast("int").alias(COHORT),
            F.col("rank").cast("int").alias("rank"),
            F.col("feature").alias("name"),
            F.col("difference").alias("value"),
        )

    parts = [
        per_cohort(v.metrics, "held_out_fit", ["rmse", "r2"]),
        per_cohort(v.intercepts, "model", ["intercept", "n_rows"]),
        per_cohort(v.totals, "held_out_points", ["predicted_points", "actual_points"]),
        v.n_higher.select(
            F.lit("higher_coefficients").alias("report"),
            F.lit(None).cast("int").alias(COHORT),
            F.lit(None).cast("int").alias("rank"),
            F.lit("n_higher").alias("name"),
            F.col("n_higher").cast("double").alias("value"),
        ),
        top(v.top_high, "top_differences_high"),
        top(v.top_low, "top_differences_low"),
        top(v.top_abs, "top_differences_abs"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_comparison_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The third flow's side reports."""
    return comparison_report(value_comparison(spark, study_cells(spark, data_dir, split=True), k))


def cohort_value_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The third flow's comparison table: one row per slot of the shared encoding.

    Read back from the table ``comparison``; the side reports are in ``report`` beside it.
    """
    path = work_path(spark, "value_comparison")
    found = value_comparison(spark, study_cells(spark, data_dir, split=True))
    found.comparison.write.parquet(f"{path}/comparison")
    comparison_report(found).write.parquet(f"{path}/report")
    return spark.read.parquet(f"{path}/comparison")


TUNING_SCHEMA = T.StructType(
    [
        T.StructField("reg_param", T.DoubleType(), False),
        T.StructField("elastic_net_param", T.DoubleType(), False),
        T.StructField("mean_rmse", T.DoubleType(), False),
        T.StructField("chosen", T.BooleanType(), False),
    ]
)


@dataclass(frozen=True)
class TuningResult:
    grid: DataFrame
    reg: float
    mix: float
    held_out_rmse: float | None
    held_out_rows: int


def study_sums(study: StudyCells, by: list[str]) -> DataFrame:
    """Sums of products of slots and points over the study's rows, for each group."""
    return pair_sums(study.cells, by, study.encoder.set_slots(), F.col("shot_value"), F.col("n"))


def other_folds(fold: str, folds: int, first: int = 0) -> Column:
    """The training sets, named by the fold that they leave out, that rows of a fold belong to."""
    return F.filter(F.sequence(F.lit(first), F.lit(folds - 1)), lambda k: k != F.col(fold))


def tune_value_model(spark: SparkSession, study: StudyCells, penalties=PENALTIES, mixes=MIXES, folds: int = 5) -> TuningResult:
    """Cross-validation of the pooled points model over penalty x mix, from one aggregation.

    Folds are a hash of each row's key, fixed across runs. The sums of four folds are the training set
    whose models are measured on the fifth; a fold without rows does not count. The best point (ties:
    larger penalty, then smaller mix) is fitted again on all training rows and measured on the held-out ones.
    """
    sums = cut_lineage(study_sums(study, [SPLIT, FOLD]), "fold_sums")
    train, grid = sums.where(SPLIT), [(float(p), float(m)) for p in penalties for m in mixes]
    left_out = train.withColumn("left_out", F.explode(other_folds(FOLD, folds)))
    pairs = add_up(left_out, ["left_out"], "train").join(add_up(train, [FOLD], "test"), F.col("left_out") == F.col(FOLD))
    errors = [row.rmse for row in tuning_errors(pairs, grid).select("rmse").collect()]
    if not errors:
        raise ValueError("cannot tune: there are no training rows in two folds")
    points = [(*point, sum(found) / len(errors)) for point, found in zip(grid, zip(*errors), strict=True)]
    best = min(points, key=lambda p: (p[2], -p[0], p[1]))
    side = lambda which: F.first(F.when(F.col(SPLIT) == which, F.col("sums")), ignorenulls=True)
    sides = add_up(sums, [SPLIT]).agg(side(True).alias("train"), side(False).alias("test")).where("test is not null")
    held_out = tuning_errors(sides, [best[:2]]).select(F.col("rmse")[0].alias("rmse")).first()
    held_out_rows = study.select(training=False).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rows = [(*point, point == best) for point in points]
    return TuningResult(spark.createDataFrame(rows, TUNING_SCHEMA), best[0], best[1], held_out.rmse if held_out else None, int(held_out_rows))


HOLDOUT_SCHEMA = T.StructType(
    [
        T.StructField("reg_param", T.DoubleType(), False),
        T.StructField("elastic_net_param", T.DoubleType(), False),
        T.StructField("held_out_rmse", T.DoubleType(), True),
        T.StructField("held_out_rows", T.LongType(), False),
    ]
)


def holdout_table(spark: SparkSession, result: TuningResult) -> DataFrame:
    """The chosen tuning point and the held-out RMSE of its refit, as one row."""
    row = (result.reg, result.mix, result.held_out_rmse, result.held_out_rows)
    return spark.createDataFrame([row], HOLDOUT_SCHEMA)


def value_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine grid points with their five-fold mean RMSE and the chosen one.

    Read back from the table ``grid``; ``holdout`` beside it has the refitted model's held-out RMSE.
    """
    path = work_path(spark, "value_model_tuning")
    result = tune_value_model(spark, study_cells(spark, data_dir, split=True, folds=True))
    result.grid.write.parquet(f"{path}/grid")
    holdout_table(spark, result).write.parquet(f"{path}/holdout")
    return spark.read.parquet(f"{path}/grid")


def best_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen tuning point refitted on all training rows, with its held-out RMSE."""
    return holdout_table(spark, tune_value_model(spark, study_cells(spark, data_dir, split=True, folds=True)))


def coefficient_difference_spread(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """How much each all-star minus other difference moves when one training fold is left out.

    The cohort models are fitted on all training rows (named -1 here) and on those without fold k, for
    each of the hash folds; per slot the report gives the difference on all training rows and
    the mean, sample standard deviation, minimum and maximum over the others.
    """
    study = study_cells(spark, data_dir, split=True, folds=True)
    sums = study_sums(study, [SPLIT, COHORT, FOLD]).where(SPLIT).withColumn("left_out", F.explode(other_folds(FOLD, folds, -1)))
    fits = cut_lineage(fit_groups(add_up(sums, [COHORT, "left_out"]), REG).select(COHORT, "left_out", "fit"), "fold_fits")
    present = {r[0] for r in fits.select(COHORT).distinct().collect()}
    if present != set(COHORTS):
        raise ValueError(f"cannot compare cohorts: only {sorted(present)} have training rows")
    signed = F.when(F.col(COHORT) == COHORTS[0], F.col("coefficient")).otherwise(-F.col("coefficient"))
    moved = fits.select(COHORT, "left_out", F.inline(F.arrays_zip("fit.slots", "fit.coefficients")).alias("slot", "coefficient"))
    moved = moved.groupBy("slot", "left_out").agg(F.sum(signed).alias("difference"))
    every = study.encoder.slots(spark).withColumn("left_out", F.explode(F.sequence(F.lit(-1), F.lit(folds - 1))))
    # A slot that is constant in both cohorts has no coefficient, which counts as 0.
    difference = F.coalesce("difference", F.lit(0.0))
    found = every.join(moved, ["slot", "left_out"], "left").select("feature", "left_out", difference.alias("difference"))
    in_fold = F.when(F.col("left_out") >= 0, F.col("difference"))
    return found.groupBy("feature").agg(
        F.max(F.when(F.col("left_out") < 0, F.col("difference"))).alias("difference"),
        F.avg(in_fold).alias("fold_mean"), F.stddev_samp(in_fold).alias("fold_sd"), F.min(in_fold).alias("fold_min"), F.max(in_fold).alias("fold_max"),
    )


def difference_intervals(shots: DataFrame, unit: str = "game_id", draws: int = DRAWS) -> DataFrame:
    """Each slot's all-star minus other difference with its standard error and 95% interval.

    ``difference`` is that over all feature rows of ``shots``, which are labelled and flagged. The rest comes
    from ``draws`` draws of whole units with replacement, on each of which both cohorts' models are fitted
    again; draws without rows of a cohort do not count. All four are null if a cohort has no rows at all.
    """
    encoder = CategoryEncoder.fit(cells(shots), weight="n")
    slots = encoder.slots(shots.sparkSession).select("slot", "feature")
    # Draws weigh each shot where it is read; sums for every unit would be larger than the shots.
    rows = spread(feature_rows(shots).select(unit, COHORT, *FEATURE_COLUMNS, "shot_value"))
    products = pair_products(rows, [unit, COHORT], encoder.set_slots(), F.col("shot_value"), F.lit(1))
    drawn = resample(products, unit, [COHORT, "i", "j"], draws).where("total <> 0")
    groups = add_up(drawn, [COHORT, "draw"]).where(F.exists("sums", lambda e: e["j"] == CONSTANT))
    fits = cut_lineage(fit_groups(groups, REG).select(COHORT, "draw", "fit"), "draw_fits")
    whole = fits.groupBy("draw").agg(F.count_distinct(COHORT).alias("cohorts")).where(F.col("cohorts") == len(COHORTS)).select("draw")
    signed = F.when(F.col(COHORT) == COHORTS[0], F.col("coefficient")).otherwise(-F.col("coefficient"))
    moved = fits.select(COHORT, "draw", F.inline(F.arrays_zip("fit.slots", "fit.coefficients")).alias("slot", "coefficient"))
    moved = moved.groupBy("slot", "draw").agg(F.sum(signed).alias("difference"))
    # Every slot has a difference in every draw: 0 where neither cohort's rows differ in it.
    every = slots.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws)))).join(F.broadcast(whole), "draw").join(moved, ["slot", "draw"], "left").withColumn("difference", F.coalesce("difference", F.lit(0.0)))
    again = F.when(F.col("draw") > 0, F.col("difference"))
    found = every.groupBy("slot").agg(
        F.max(F.when(F.col("draw") == 0, F.col("difference"))).alias("difference"), F.stddev_samp(again).alias("standard_error"),
        F.percentile(again, F.lit(0.025)).alias("low"), F.percentile(again, F.lit(0.975)).alias("high"),
    )
    return slots.join(found, "slot", "left").select("feature", "difference", "standard_error", "low", "high")


def coefficient_difference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure the headline differences are, by drawing games anew."""
    return difference_intervals(flagged_shots(spark, data_dir))


def fit_each(shots: DataFrame, group: str, reg: float = REG) -> DataFrame:
    """One points model for each value of ``group``, however many there are: (group, feature, coefficient).

    All models share the slots of all rows. A group has a row for each slot that differs among its rows
    and one for its intercept. Rows are collapsed to counts before they are grouped, so a group with very
    many rows is no larger than its distinct shots.
    """
    table = cut_lineage(cells(shots.where(F.col(group).isNotNull()), by=[group], labels=["shot_value"]), "group_cells")
    encoder = CategoryEncoder.fit(table, weight="n")
    fits = fit_groups(add_up(pair_sums(table, [group], encoder.set_slots(), F.col("shot_value"), F.col("n")), [group]), reg)
    # The sums with the constant tell which slots are set in some rows only.
    counts = F.map_from_entries(F.transform(F.filter("sums", lambda e: (e["i"] == CONSTANT) & (e["j"] >= 0)), lambda e: F.struct(e["j"], e["total"])))
    slots = fits.select(group, "fit", counts.alias("counts")).select(
        group, "counts", "fit.n_rows", F.inline(F.arrays_zip("fit.slots", "fit.coefficients")).alias("slot", "coefficient")
    ).where(F.col("counts")[F.col("slot")] < F.col("n_rows"))
    named = slots.join(broadcast_if_small(encoder.slots(shots.sparkSession).select("slot", "feature")), "slot")
    intercepts = fits.select(group, F.lit(INTERCEPT_NAME).alias("feature"), F.col("fit.intercept").alias("coefficient"))
    return named.select(group, "feature", "coefficient").union(intercepts)


def player_value_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's own model of shot points: which shots pay off for whom."""
    return fit_each(labelled_shots(spark, data_dir), "player_id")
