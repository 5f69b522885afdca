"""Counting and summary queries over labelled, flagged shots (the first flow and its views)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.labels import with_labels
from cohortlens.operators import counts
from cohortlens.operators.cohort import (
    COHORT,
    NAME_AND_SEASON_MATCH,
    distinct_members,
    flag_members,
    match_candidates,
    select_cohort,
    unmatched_members,
)
from cohortlens.operators.history import totals_as_known, with_periods
from cohortlens.operators.similar_names import similar_names
from cohortlens.plans.prepare import flagged_shots, labelled_shots
from cohortlens.session import broadcast_if_small, cut_lineage
from cohortlens.sources.tables import RECORD_KEY, SHOT_COLUMNS, SHOT_KEY, read_roster, read_shots, read_teams


def total_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of delivered shot rows, repeats and corrections included."""
    return counts.row_count(read_shots(spark, data_dir), "n_shots")


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Made and missed rows under the exact outcome label."""
    return counts.outcome_counts(labelled_shots(spark, data_dir))


def label_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and point value of every shot row."""
    return labelled_shots(spark, data_dir).select(*RECORD_KEY, "shot_outcome", "shot_value")


def flag_allstar_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shot row with the any-year all-star flag; the row count is unchanged."""
    return flag_members(read_shots(spark, data_dir), read_roster(spark, data_dir)).select(
        *RECORD_KEY, "player_name", COHORT
    )


def flag_allstar_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shot row flagged when its shooter was an all-star in that same season."""
    flagged = flag_members(
        read_shots(spark, data_dir), read_roster(spark, data_dir), NAME_AND_SEASON_MATCH, "is_all_star_season"
    )
    return flagged.select(*RECORD_KEY, "season_1", "player_name", "is_all_star_season")


def distinct_roster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct roster name string once."""
    return distinct_members(read_roster(spark, data_dir), ["player"])


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shot rows per cohort."""
    return counts.cohort_sizes(flagged_shots(spark, data_dir), COHORT, "n_shots")


def allstar_cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-star cohort's shot rows with all columns unchanged."""
    flagged = flag_members(read_shots(spark, data_dir), read_roster(spark, data_dir))
    return select_cohort(flagged, COHORT, 1).select(*SHOT_COLUMNS)


PREVIEW_COLUMNS = [
    "player_name",
    "game_id",
    "shot_value",
    "shot_outcome",
    COHORT,
    "action_type",
    "basic_zone",
    "zone_name",
    "zone_range",
    "loc_x",
    "loc_y",
    "shot_distance",
]


def shot_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any twenty rows, labelled and flagged, with the inspected columns; no more of the table is read."""
    shots = with_labels(read_shots(spark, data_dir).limit(n))
    return flag_members(shots, read_roster(spark, data_dir)).select(*PREVIEW_COLUMNS)


def shot_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, made, missed and all-star shot counts in one aggregate."""
    return flagged_shots(spark, data_dir).agg(
        F.count(F.lit(1)).alias("total_shots"),
        F.count_if(F.col("shot_outcome") == 1).alias("made_shots"),
        F.count_if(F.col("shot_outcome") == 0).alias("missed_shots"),
        F.count_if(F.col(COHORT) == 1).alias("all_star_shots"),
    )


def make_rate_by_zone_and_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, makes, points, make rate and points per attempt by cohort and basic zone."""
    return counts.outcome_summary(flagged_shots(spark, data_dir), [COHORT, "basic_zone"], rates=True)


def points_per_shot_by_action_and_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, points and points per attempt by cohort and action type."""
    return counts.points_per_attempt(flagged_shots(spark, data_dir), [COHORT, "action_type"])


def player_shot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: attempts, makes, points, three-point attempts and all-star rows."""
    return counts.player_summary(flagged_shots(spark, data_dir))


def season_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, makes and points per season and cohort."""
    return counts.outcome_summary(flagged_shots(spark, data_dir), ["season_1", COHORT])


def unmatched_roster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster names equal to no shooter name, with record count and year span."""
    return unmatched_members(read_roster(spark, data_dir), read_shots(spark, data_dir))


def misspelled_roster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shooters whose names are one or two edits from a roster name that matches none exactly."""
    shots = read_shots(spark, data_dir)
    unmatched = unmatched_members(read_roster(spark, data_dir), shots).select("player")
    found = similar_names(unmatched, shots.select("player_name"))
    return found.select(F.col("name").alias("player"), F.col("other").alias("shooter_name"), "edits")


def team_shot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, makes and points per team, named from the teams table.

    Shots are aggregated per team_id first; only the small per-team result meets
    the teams table.
    """
    per_team = counts.outcome_summary(labelled_shots(spark, data_dir), ["team_id"])
    teams = read_teams(spark, data_dir).select("team_id", "abbreviation", "team_name")
    return per_team.join(broadcast_if_small(teams), "team_id", "inner").select(
        "team_id", "abbreviation", "team_name", "attempts", "makes", "points"
    )


def three_point_share_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of three-point attempts and their make rate per cohort."""
    return counts.three_point_share(flagged_shots(spark, data_dir), [COHORT])


def top_scorers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten players with the most field-goal points, ties by player id."""
    return counts.top_by_points(labelled_shots(spark, data_dir), "player_id", "shot_value", k)


def game_team_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, makes and points per game and shooting team."""
    return counts.outcome_summary(labelled_shots(spark, data_dir), ["game_id", "team_id"])


def made_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (derived outcome, delivered made flag)."""
    return counts.crosstab_counts(labelled_shots(spark, data_dir), ["shot_outcome", "shot_made"])


def allstar_selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct selected seasons per roster name."""
    return counts.selection_counts(read_roster(spark, data_dir))


# Shot-distance bands in feet: (label, lowest, highest); the last band is open-ended.
DISTANCE_BANDS = [("00-03 ft", 0, 3), ("04-09 ft", 4, 9), ("10-15 ft", 10, 15), ("16-22 ft", 16, 22), ("23+ ft", 23, None)]


def distance_band(distance: str = "shot_distance"):
    """The band label of a shot distance; null for a null or negative distance."""
    d = F.col(distance)
    expr = None
    for label, low, high in DISTANCE_BANDS:
        cond = d >= F.lit(low) if high is None else d.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def make_rate_by_distance_and_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, makes, points, make rate and points per attempt by cohort and distance band."""
    shots = flagged_shots(spark, data_dir).withColumn("distance_band", distance_band())
    return counts.outcome_summary(shots, [COHORT, "distance_band"], rates=True)


def period_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, makes, points and make rate by quarter (5 and up are overtimes) and cohort."""
    return counts.outcome_summary(flagged_shots(spark, data_dir), ["quarter", COHORT], rates=True).drop(
        "points_per_attempt"
    )


def correction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: delivered rows, distinct shots, shots delivered in more than one version,
    and shots whose versions disagree on the outcome.

    Rows are first reduced per shot (a partial aggregate on a fine-grained key), then
    per season; a shot's season is the smallest season any of its rows names.
    """
    per_shot = labelled_shots(spark, data_dir).groupBy(*SHOT_KEY).agg(
        F.min("season_1").alias("season_1"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("loaded_at").alias("versions"),
        (F.max("shot_outcome") != F.min("shot_outcome")).alias("flipped"),
    )
    return per_shot.groupBy("season_1").agg(
        F.sum("rows").cast("long").alias("delivered_rows"),
        F.count(F.lit(1)).alias("shots"),
        F.count_if(F.col("versions") > 1).alias("corrected_shots"),
        F.count_if(F.col("flipped")).alias("flipped_outcomes"),
    )


def zone_make_rate_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basic zone: each cohort's attempts and make rate, their difference (all-star
    minus other) and the two-proportion z statistic, a model-free check of the value
    comparison. A null zone is its own group; z is null when a cohort has no attempts
    there or the pooled rate is 0 or 1.
    """
    per = counts.outcome_summary(flagged_shots(spark, data_dir), [COHORT, "basic_zone"])

    def side(value: int, column: str):
        return F.sum(F.when(F.col(COHORT) == value, F.col(column))).cast("long")

    wide = per.groupBy("basic_zone").agg(
        F.coalesce(side(1, "attempts"), F.lit(0)).alias("attempts_all_star"),
        F.coalesce(side(1, "makes"), F.lit(0)).alias("makes_all_star"),
        F.coalesce(side(0, "attempts"), F.lit(0)).alias("attempts_other"),
        F.coalesce(side(0, "makes"), F.lit(0)).alias("makes_other"),
    )
    a1, m1, a0, m0 = (F.col(c) for c in ("attempts_all_star", "makes_all_star", "attempts_other", "makes_other"))
    r1 = F.try_divide(m1.cast("double"), a1.cast("double"))
    r0 = F.try_divide(m0.cast("double"), a0.cast("double"))
    pooled = (m1 + m0).cast("double") / (a1 + a0).cast("double")
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / a1 + F.lit(1.0) / a0))
    usable = (a1 > 0) & (a0 > 0) & (pooled > 0) & (pooled < 1)
    return wide.select(
        "basic_zone",
        "attempts_all_star",
        r1.alias("make_rate_all_star"),
        "attempts_other",
        r0.alias("make_rate_other"),
        (r1 - r0).alias("difference"),
        F.when(usable, (r1 - r0) / se).alias("z"),
    )


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shooters delivered under more than one name spelling, one row per (player, spelling).

    Spellings compare exactly, so a trailing space, decomposed accents or a null name are
    separate variants; n_spellings counts a player's variants (null included) and n_rows
    the rows under this one. These are the rows an exact-name roster flag can miss.
    """
    per_name = read_shots(spark, data_dir).groupBy("player_id", "player_name").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    spellings = per_name.groupBy("player_id").agg(F.count(F.lit(1)).alias("n_spellings"))
    return (
        per_name.join(spellings.where(F.col("n_spellings") > 1), "player_id", "inner")
        .select("player_id", "player_name", "n_rows", "n_spellings")
    )


def roster_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster names that match no shooter exactly, with the shooter spellings they match
    loosely (trailing spaces, accents, '?', a stray trailing capital), to repair the roster
    while the flag itself stays exact."""
    return match_candidates(read_roster(spark, data_dir), read_shots(spark, data_dir))


def season_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's shots, makes and points as they stood at every month's start.

    Explains past reports, which later corrections and late records have changed since.
    """
    shots = labelled_shots(spark, data_dir).select(*RECORD_KEY, "season_1", F.col("shot_outcome").alias("makes"), F.col("shot_value").alias("points"))
    versions = cut_lineage(with_periods(shots, SHOT_KEY), "shot_versions")
    return totals_as_known(versions, ["season_1"], ["makes", "points"]).select(
        "as_of", "season_1", F.col("known").alias("shots"), "makes", "points"
    )
