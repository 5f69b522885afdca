"""The made-shot classifier: penalized logistic regression on action and zone.

Fits run on the materialized study cells; per-row scores are lookups of the fitted
per-level weights, so scoring the event table is one pass of built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.features import FEATURE_COLUMNS, feature_rows
from cohortlens.operators.metrics import classification_metrics as metrics_from_confusion
from cohortlens.operators.metrics import confusion_counts, threshold_metrics
from cohortlens.operators.models import FittedModel, fit_logistic, predicted_class, probability
from cohortlens.plans.prepare import StudyCells, study_cells
from cohortlens.sources.tables import RECORD_KEY, read_shots

REG = 0.1
MAX_ITER = 20


def _fit_all(study: StudyCells) -> FittedModel:
    return fit_logistic(study.select(), study.encoder, "shot_outcome", reg=REG, max_iter=MAX_ITER)


def _scored_cells(study: StudyCells, fit: FittedModel, training: bool | None = None) -> DataFrame:
    prob = probability(study.encoder, fit)
    return study.select(training=training).withColumn("prediction", predicted_class(prob))


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named coefficients and intercept of the logistic model over all feature rows."""
    return _fit_all(study_cells(spark, data_dir)).coefficients_frame(spark, with_intercept=True)


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a make and predicted class for every feature row."""
    study = study_cells(spark, data_dir)
    fit = _fit_all(study)
    rows = feature_rows(read_shots(spark, data_dir), FEATURE_COLUMNS)
    prob = probability(study.encoder, fit)
    return rows.select(*RECORD_KEY, prob.alias("probability"), predicted_class(prob).alias("prediction"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows by actual and predicted class, all four pairs."""
    study = study_cells(spark, data_dir)
    return confusion_counts(_scored_cells(study, _fit_all(study)), "shot_outcome", "prediction", "n")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 for made shots over all feature rows."""
    study = study_cells(spark, data_dir)
    confusion = confusion_counts(_scored_cells(study, _fit_all(study)), "shot_outcome", "prediction", "n")
    return metrics_from_confusion(confusion)


def classifier_report(study: StudyCells) -> DataFrame:
    """Held-out confusion counts and metrics of the model fitted on training rows."""
    fit = fit_logistic(
        study.select(training=True), study.encoder, "shot_outcome", reg=REG, max_iter=MAX_ITER,
        what="the classifier on training rows",
    )
    confusion = confusion_counts(_scored_cells(study, fit, training=False), "shot_outcome", "prediction", "n")
    report = metrics_from_confusion(confusion)
    return report.select(
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("held_out_rows"),
        "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1",
    )


def shot_make_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second flow: encode once, split 80/20, fit on training rows, score held-out rows."""
    return classifier_report(study_cells(spark, data_dir, split=True))


def classifier_threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the classifier ranks all feature rows, and the threshold with the best F1."""
    study = study_cells(spark, data_dir)
    made = study.cells.where("shot_outcome = 1")
    # Without any make there is nothing to fit, and no threshold.
    score = F.lit(0.0) if made.isEmpty() else probability(study.encoder, _fit_all(study))
    return threshold_metrics(study.cells.withColumn("probability", score), weight="n")


def classifier_calibration(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Held-out made rate per predicted-probability band of the classifier fitted on training rows.

    Bands are fixed-width (0-0.1, 0.1-0.2, ...). A calibrated model's made rate in each
    band lies near the band's mean predicted probability.
    """
    study = study_cells(spark, data_dir, split=True)
    fit = fit_logistic(
        study.select(training=True), study.encoder, "shot_outcome", reg=REG, max_iter=MAX_ITER,
        what="the classifier on training rows",
    )
    prob = probability(study.encoder, fit)
    held_out = study.select(training=False).withColumn("p", prob)
    band = F.least(F.floor(F.col("p") * F.lit(bands)), F.lit(bands - 1)).cast("int")
    return (
        held_out.withColumn("band", band)
        .groupBy("band")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.sum(F.col("n") * F.col("shot_outcome")).cast("long").alias("makes"),
            (F.sum(F.col("n") * F.col("p")) / F.sum("n")).alias("mean_probability"),
        )
        .select(
            (F.col("band") / F.lit(bands)).alias("band_low"),
            ((F.col("band") + 1) / F.lit(bands)).alias("band_high"),
            "rows",
            "makes",
            (F.col("makes") / F.col("rows")).alias("made_rate"),
            "mean_probability",
        )
    )
