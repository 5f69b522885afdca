"""Models over time: score newly delivered shots with saved models, and test models on the next season."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.labels import with_labels
from cohortlens.operators.cohort import COHORT
from cohortlens.operators.features import CategoryEncoder, cells
from cohortlens.operators.models import fit_linear, fit_logistic
from cohortlens.operators.moments import CONSTANT, LABEL, add_up, pair_sums, tuning_errors
from cohortlens.plans.ingest import load_season_files
from cohortlens.plans.prepare import LABELS, flagged_shots
from cohortlens.session import cut_lineage, work_path
from cohortlens.sources.tables import read_shots

REG = 0.1
# Sums over a season's shots: their number, points and squared points.
SUMS = {"rows": (CONSTANT, CONSTANT), "points": (CONSTANT, LABEL), "squares": (LABEL, LABEL)}


def fit_shot_scorer(history: DataFrame) -> PipelineModel:
    """One pipeline of encoder, make classifier and points model, fitted on labelled past shots."""
    table = cut_lineage(cells(history, labels=LABELS), "history_cells")
    encoder = CategoryEncoder.fit(table, weight="n")
    makes = fit_logistic(table, encoder, "shot_outcome", reg=REG)
    points = fit_linear(table, encoder, "shot_value", reg=REG)
    scaled = [
        ElementwiseProduct(scalingVec=Vectors.dense(fit.scales), inputCol="features", outputCol=f"{name}_features")
        for name, fit in (("make", makes), ("points", points))
    ]
    makes.model.setFeaturesCol("make_features").setProbabilityCol("make").setPredictionCol("make_class")
    points.model.setFeaturesCol("points_features").setPredictionCol("expected_points")
    encode = encoder.to_pipeline_model(history.sparkSession)
    return PipelineModel(stages=[*encode.stages, *scaled, makes.model, points.model])


def score_shots(scorer: PipelineModel, shots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(shots with ``make_probability`` and ``expected_points``, shots set aside with their ``reason``).

    A shot is set aside if one of its features is null or has a level that the scorer never saw.
    """
    levels = {s.getInputCol(): s.labels for s in scorer.stages if isinstance(s, StringIndexerModel)}
    reason = F.coalesce(
        *[F.when(F.col(c).isNull(), F.lit(f"missing:{c}")).when(~F.col(c).isin(known), F.lit(f"unknown:{c}")) for c, known in levels.items()]
    )
    scored = scorer.transform(shots.where(reason.isNull()))
    return (
        scored.select(*shots.columns, vector_to_array("make")[1].alias("make_probability"), "expected_points"),
        shots.withColumn("reason", reason).where(F.col("reason").isNotNull()),
    )


def score_new_season_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the season files' shots with models fitted on the delivered shots, saved and loaded again.

    The fitted pipeline is saved as ``scorer``, and shots that cannot be scored as ``set_aside``.
    """
    path = work_path(spark, "new_season")
    fit_shot_scorer(with_labels(read_shots(spark, data_dir))).write().save(f"{path}/scorer")
    scored, set_aside = score_shots(PipelineModel.load(f"{path}/scorer"), load_season_files(spark, data_dir))
    set_aside.write.parquet(f"{path}/set_aside")
    return scored.select("file_name", "line_no", "make_probability", "expected_points")


def backtest_seasons(shots: DataFrame) -> DataFrame:
    """Fit each cohort's points model on all seasons before a season, and measure it on that season.

    One row per season and cohort that has shots in it and earlier. ``baseline_rmse`` is the error of
    predicting the mean of the earlier shots. ``shots`` are labelled and flagged. The rows are read once:
    what earlier seasons add up to is taken from the sums of each season.
    """
    season = "season_1"
    table = cut_lineage(cells(shots.where(F.col(season).isNotNull()), by=[season, COHORT], labels=["shot_value"]), "season_cells")
    # Slots are those of all feature rows, also of rows without a season.
    encoder = CategoryEncoder.fit(cells(shots), weight="n")
    sums = cut_lineage(pair_sums(table, [season, COHORT], encoder.set_slots(), F.col("shot_value"), F.col("n")), "season_sums")
    later = sums.select(season).distinct().withColumnRenamed(season, "test_season")
    earlier = sums.join(F.broadcast(later), F.col(season) < F.col("test_season"))
    tests = add_up(earlier, ["test_season", COHORT], "train").join(
        add_up(sums.withColumnRenamed(season, "test_season"), ["test_season", COHORT], "test"), ["test_season", COHORT]
    )
    total = lambda side, i, j: F.filter(side, lambda e: (e["i"] == i) & (e["j"] == j))[0]["total"]
    measured = tuning_errors(tests, [(REG, 0.0)]).select(
        F.col("test_season").cast("int"), F.col(COHORT).cast("int"), F.col("rmse")[0].alias("rmse"),
        *[total(side, *pair).alias(f"{side}_{name}") for side in ("train", "test") for name, pair in SUMS.items()],
    )
    mean = F.col("test_points") / F.col("test_rows")
    spread = F.col("test_squares") / F.col("test_rows") - mean * mean
    off = mean - F.col("train_points") / F.col("train_rows")
    # Points are whole numbers, so a spread this small is one of rounding.
    r2 = F.when(spread > 1e-12, 1 - F.col("rmse") * F.col("rmse") / spread)
    return measured.select(
        "test_season", COHORT, F.col("train_rows").cast("long"), F.col("test_rows").cast("long"),
        "rmse", r2.alias("r2"), F.sqrt(F.greatest(spread, F.lit(0.0)) + off * off).alias("baseline_rmse"),
    )


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each cohort's points model on the season after those it was fitted on."""
    return backtest_seasons(flagged_shots(spark, data_dir))
