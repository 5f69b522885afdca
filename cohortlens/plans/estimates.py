"""Approximate and sampled views for very large shot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.approx import approx_distinct, approx_quantiles, frequent_values
from cohortlens.operators.cohort import COHORT, flag_members
from cohortlens.operators.sampling import stratified_sample
from cohortlens.plans.prepare import flagged_shots
from cohortlens.sources.tables import RECORD_KEY, SHOT_COLUMNS, read_roster, read_shots


def approx_distinct_players_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct shooters per season (HyperLogLog++, 1% standard error)."""
    return approx_distinct(read_shots(spark, data_dir), ["season_1"], "player_id", "approx_players")


def approx_distance_quantiles_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quartiles and 90th percentile of shot distance per cohort."""
    return approx_quantiles(
        flagged_shots(spark, data_dir), [COHORT], "shot_distance", [0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"]
    )


def stratified_sample_by_cohort(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """A reproducible 10% sample of shot rows within each cohort."""
    flagged = flag_members(read_shots(spark, data_dir), read_roster(spark, data_dir))
    return stratified_sample(flagged.select(*SHOT_COLUMNS, COHORT), [COHORT], fraction, key=RECORD_KEY)


def approx_top_action_types(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Action types held by at least 1% of rows, with their counts."""
    return frequent_values(read_shots(spark, data_dir), "action_type", support, "approx_rows")
