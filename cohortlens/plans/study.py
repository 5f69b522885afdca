"""The whole study in one job: season files and roster to the cohort comparison.

1. Parse the raw season files (bad lines quarantined) and combine their records with
   the delivered shot rows.
2. Label outcomes and point values, flag all-star shooters, count.
3. Encode action and zone once, split 80/20, fit the logistic classifier and score
   held-out rows.
4. Fit one ridge model of points per cohort on training rows and compare the named
   coefficients; report fit, intercepts, reconciliation and the top differences.

The result is a long table of (section, metric, value) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.labels import with_labels
from cohortlens.operators.cohort import COHORT, flag_members
from cohortlens.plans.classifier import classifier_report
from cohortlens.plans.prepare import study_cells_from
from cohortlens.plans.value_models import value_comparison
from cohortlens.sources.season_files import parse_season_lines
from cohortlens.sources.tables import RECORD_KEY, SHOT_COLUMNS, read_roster, read_season_lines, read_shots

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType(), False),
        T.StructField("metric", T.StringType(), False),
        T.StructField("value", T.DoubleType(), True),
    ]
)
SOURCE_KEY = ["file_name", "line_no"]


def _long(df: DataFrame, section: str, prefix: str = "") -> DataFrame:
    """One-row metrics frame as (section, metric, value) rows."""
    cols = [c for c in df.columns]
    melted = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, "metric", "value"
    )
    return melted.select(
        F.lit(section).alias("section"), F.concat(F.lit(prefix), F.col("metric")).alias("metric"), "value"
    )


def study_shots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(all shot rows, quarantined season-file lines).

    Season-file records have no delivery key, so they carry their file and line as
    their identity; delivered rows carry nulls there.
    """
    valid, bad = parse_season_lines(read_season_lines(spark, data_dir))
    from_files = valid.withColumns(
        {"game_event_id": F.lit(None).cast("int"), "loaded_at": F.lit(None).cast("timestamp")}
    ).select(*SHOT_COLUMNS, *SOURCE_KEY)
    delivered = read_shots(spark, data_dir).select(
        *SHOT_COLUMNS, F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no")
    )
    return delivered.unionByName(from_files), bad


def run_study(spark: SparkSession, data_dir: str) -> DataFrame:
    shots, bad = study_shots(spark, data_dir)
    flagged = flag_members(with_labels(shots), read_roster(spark, data_dir))
    summary = flagged.agg(
        F.count(F.lit(1)).alias("total_shots"),
        F.count_if(F.col("file_name").isNotNull()).alias("season_file_records"),
        F.count_if(F.col("shot_outcome") == 1).alias("made_shots"),
        F.count_if(F.col("shot_outcome") == 0).alias("missed_shots"),
        F.count_if(F.col(COHORT) == 1).alias("all_star_shots"),
    )
    quarantined = bad.agg(F.count(F.lit(1)).alias("quarantined_lines"))
    study = study_cells_from(flagged, key=[*RECORD_KEY, *SOURCE_KEY], split=True)
    classifier = classifier_report(study)
    values = value_comparison(spark, study)
    per_cohort = values.metrics.join(values.intercepts, COHORT).join(values.totals, COHORT)
    parts = [
        _long(quarantined, "ingest"),
        _long(summary, "labels"),
        _long(classifier, "classifier"),
        _long(values.n_higher, "value_models"),
    ]
    for cohort in (1, 0):
        one = per_cohort.where(F.col(COHORT) == cohort).drop(COHORT)
        parts.append(_long(one, "value_models", f"cohort_{cohort}_"))
    top = values.top_abs.select(
        F.lit("top_differences_abs").alias("section"),
        F.concat(F.format_string("%02d:", F.col("rank")), F.col("feature")).alias("metric"),
        F.col("difference").alias("value"),
    )
    parts.append(top)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shot_study_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole study and return its report as (section, metric, value) rows."""
    return run_study(spark, data_dir)
