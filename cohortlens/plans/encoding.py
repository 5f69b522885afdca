"""Feature encoding, split and coverage queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.cohort import COHORT
from cohortlens.operators.features import FEATURE_COLUMNS, CategoryEncoder, feature_rows
from cohortlens.operators.levels import LevelTable, extend_levels, fit_points, score_points
from cohortlens.operators.sampling import split_flag
from cohortlens.plans.prepare import flagged_shots, labelled_shots, study_cells
from cohortlens.session import work_path
from cohortlens.sources.tables import RECORD_KEY, read_shots


def fitted_encoder(spark: SparkSession, data_dir: str) -> CategoryEncoder:
    """The vocabulary of the three feature columns over all feature rows (one pass)."""
    return CategoryEncoder.fit(read_shots(spark, data_dir), FEATURE_COLUMNS)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's level numbers for action type, zone name and zone range."""
    shots = read_shots(spark, data_dir)
    indexed = LevelTable.fit(shots, FEATURE_COLUMNS).index(feature_rows(shots, FEATURE_COLUMNS))
    return indexed.select(*RECORD_KEY, *[f"{c}_index" for c in FEATURE_COLUMNS])


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered levels of each feature column with their row counts."""
    return fitted_encoder(spark, data_dir).vocabulary(spark)


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of every slot of the encoded feature vector."""
    return fitted_encoder(spark, data_dir).slots(spark)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's indicator array in slot order."""
    shots = read_shots(spark, data_dir)
    encoder = CategoryEncoder.fit(shots, FEATURE_COLUMNS)
    return encoder.encode(feature_rows(shots, FEATURE_COLUMNS)).select(*RECORD_KEY, "features")


def sparse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's set slots only, from a vocabulary that is joined and may have any size."""
    shots = read_shots(spark, data_dir)
    return LevelTable.fit(shots, FEATURE_COLUMNS).encode(feature_rows(shots, FEATURE_COLUMNS)).select(*RECORD_KEY, "slots")


def growing_level_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of the feature columns, numbered season by season so that a number never changes.

    What each season adds is saved as ``dictionary/first_season=...``; the version after a season is its
    part and the earlier ones. A points model fitted on the first season's version is saved as ``model``
    and scores the last season's shots, saved as ``scores``.
    """
    path = work_path(spark, "level_dictionary")
    shots = feature_rows(labelled_shots(spark, data_dir), FEATURE_COLUMNS)
    seasons = [r[0] for r in shots.select("season_1").distinct().orderBy("season_1").collect()]
    schema = "column string, level string, level_index int, first_season int"
    saved = lambda: spark.read.schema(schema).parquet(f"{path}/dictionary")
    for season in seasons:
        rows = shots.where(F.col("season_1") == season)
        known = None if season == seasons[0] else saved()
        extend_levels(known, rows, season).drop("first_season").write.parquet(f"{path}/dictionary/first_season={season}")
        if season == seasons[0]:
            fit_points(rows, saved(), F.col("shot_value")).write.parquet(f"{path}/model")
    if not seasons:
        return spark.createDataFrame([], schema)
    last = shots.where(F.col("season_1") == seasons[-1]).select(*RECORD_KEY, *FEATURE_COLUMNS)
    score_points(last, saved(), spark.read.parquet(f"{path}/model")).write.parquet(f"{path}/scores")
    return saved()


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shot row with a reproducible, partition-independent 80/20 side."""
    return split_flag(read_shots(spark, data_dir)).select(*RECORD_KEY, "is_training")


def cohort_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shot row with its cohort and side; the hash split is about 80/20 in each cohort."""
    return split_flag(flagged_shots(spark, data_dir)).select(*RECORD_KEY, COHORT, "is_training")


def level_coverage_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and slot, the feature rows where that slot is set (zero included).

    The shots are read once, into cells. Cells are counted per (cohort, column, level); the small
    result is matched to the list of every (cohort, slot) pair so unused slots show 0.
    """
    study = study_cells(spark, data_dir)
    pairs = study.cells.select(
        COHORT,
        "n",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in FEATURE_COLUMNS])
        ),
    )
    per_level = pairs.groupBy(COHORT, "column", "level").agg(F.sum("n").alias("n_active"))
    # Both lists are small and already on the driver side: cohort values of an
    # aggregated table and the encoder's slots.
    cohorts = sorted(r[0] for r in per_level.select(COHORT).distinct().collect())
    grid_rows = [(v, c, level, feature) for v in cohorts for _, c, level, feature in study.encoder.slot_list()]
    grid = spark.createDataFrame(grid_rows, f"{COHORT} int, column string, level string, feature string")
    return grid.join(per_level, [COHORT, "column", "level"], "left").select(
        COHORT, "feature", F.coalesce(F.col("n_active"), F.lit(0)).cast("long").alias("n_active")
    )
