"""Queries that look for skill behind the all-star flag: who makes shots, from where, and in what order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.labels import with_labels
from cohortlens.operators.alike import most_alike
from cohortlens.operators.cohort import COHORT
from cohortlens.operators.curate import latest_per_key
from cohortlens.operators.effects import fit_effects
from cohortlens.operators.features import FEATURE_COLUMNS, CategoryEncoder, cells, feature_rows
from cohortlens.operators.models import fit_linear, linear_score
from cohortlens.operators.ranking import number_rows
from cohortlens.plans.prepare import flagged_shots, labelled_shots
from cohortlens.plans.value_models import REG
from cohortlens.session import broadcast_if_small, cut_lineage, work_path
from cohortlens.sources.tables import read_selections, read_shots, read_teams

# A spot's figures cover the cells up to this many feet away in both directions.
REACH = 2
COHORT_SUMS = ("attempts_all_star", "points_all_star", "attempts_other", "points_other")


def cohort_sums() -> list[Column]:
    """Attempts and points of each cohort, to aggregate labelled and flagged shots with."""
    star, points = F.col(COHORT) == 1, F.col("shot_value")
    sums = (F.count_if(star), F.sum(F.when(star, points).otherwise(0)), F.count_if(~star), F.sum(F.when(star, 0).otherwise(points)))
    return [s.cast("long").alias(name) for s, name in zip(sums, COHORT_SUMS, strict=True)]


def per_shot(cohort: str) -> Column:
    """A cohort's points per shot, null without attempts."""
    return F.try_divide(F.col(f"points_{cohort}").cast("double"), F.col(f"attempts_{cohort}"))


def allstar_gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the all-stars' lead in points per shot into better choice and better making of shots.

    One row for each kind of shot. All effects together add up to the lead.
    """
    kinds = feature_rows(flagged_shots(spark, data_dir)).groupBy(*FEATURE_COLUMNS).agg(*cohort_sums())
    kinds = cut_lineage(kinds, "shot_kinds")
    stars, star_points, others, other_points = (n or 0 for n in kinds.agg(*[F.sum(c) for c in COHORT_SUMS]).first())
    mean = (star_points + other_points) / max(1, stars + others)
    star, other = F.coalesce("star", "other"), F.coalesce("other", "star")
    star_share = F.try_divide(F.col("attempts_all_star").cast("double"), F.lit(stars))
    other_share = F.try_divide(F.col("attempts_other").cast("double"), F.lit(others))
    return kinds.withColumns({"star": per_shot("all_star"), "other": per_shot("other")}).select(
        *FEATURE_COLUMNS, "attempts_all_star", "attempts_other",
        F.col("star").alias("points_per_shot_all_star"), F.col("other").alias("points_per_shot_other"),
        ((star_share - other_share) * ((star + other) / 2 - mean)).alias("selection_effect"),
        ((star - other) * (star_share + other_share) / 2).alias("making_effect"),
    )


def allstar_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose shots the flag by name puts, or should put, into the all-star cohort.

    Read back from the table ``players``; ``cohorts`` beside it has each cohort's shots and points
    per shot, flagged by name and by player id.
    """
    path = work_path(spark, "flag_audit")
    selected = read_selections(spark, data_dir).select("player_id", F.lit(1).alias("selected")).distinct()
    counts = flagged_shots(spark, data_dir).groupBy("player_id", COHORT).agg(F.count("*").alias("n"), F.sum("shot_value").alias("points"))
    counts = counts.join(selected, "player_id", "left").withColumn("is_selected", F.coalesce("selected", F.lit(0)))
    counts = cut_lineage(counts, "flag_counts")
    shots_where = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    players = counts.groupBy("player_id", "is_selected").agg(
        F.sum("n").alias("n_shots"), shots_where(F.col(COHORT) == 1).alias("n_flagged"),
        shots_where(F.col(COHORT) != F.col("is_selected")).alias("n_wrong"),
    )
    players.filter("is_selected = 1 or n_flagged > 0").write.parquet(f"{path}/players")
    flags = F.array(*[F.struct(F.lit(by).alias("flagged_by"), F.col(c).alias(COHORT)) for by, c in (("name", COHORT), ("player_id", "is_selected"))])
    cohorts = counts.select("n", "points", F.inline(flags)).groupBy("flagged_by", COHORT)
    cohorts.agg(F.sum("n").alias("n_shots"), (F.sum("points") / F.sum("n")).alias("points_per_shot")).write.parquet(f"{path}/cohorts")
    return spark.read.parquet(f"{path}/players")


def court_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both cohorts' points per shot around every spot of one foot from which someone shot.

    Shots are counted by spot first; only these counts are spread over neighbouring spots.
    """
    finite = lambda c: F.abs(c) < float("inf")  # false for infinities and NaN, null for null
    shots = flagged_shots(spark, data_dir).filter(finite("loc_x") & finite("loc_y"))
    spots = shots.groupBy(F.floor("loc_x").alias("x"), F.floor("loc_y").alias("y")).agg(*cohort_sums())
    steps = F.sequence(F.lit(-REACH), F.lit(REACH))
    near = spots.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps))
    around = near.groupBy((F.col("x") + F.col("dx")).cast("int").alias("cell_x"), (F.col("y") + F.col("dy")).cast("int").alias("cell_y")).agg(
        *[F.sum(c).alias(c) for c in COHORT_SUMS], F.bool_or((F.col("dx") == 0) & (F.col("dy") == 0)).alias("used")
    )
    star, other = per_shot("all_star"), per_shot("other")
    return around.filter("used").select(
        "cell_x", "cell_y", "attempts_all_star", "attempts_other",
        star.alias("points_per_shot_all_star"), other.alias("points_per_shot_other"), (star - other).alias("difference"),
    )


def streak_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes right after a make, against their mean over all orders of each game's shots.

    Each shot counts once, in its latest version. Sequences stay within one player's game.
    """
    shots = with_labels(latest_per_key(read_shots(spark, data_dir).select("game_id", "game_event_id", "loaded_at", "player_id", "event_type", "shot_type")))
    games = shots.groupBy("player_id", "game_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("game_event_id", "shot_outcome"))), lambda s: s["shot_outcome"]).alias("made")
    ).filter(F.size("made") > 1)
    pairs = F.arrays_zip(F.expr("slice(made, 1, size(made) - 1)").alias("before"), F.expr("slice(made, 2, size(made) - 1)").alias("now"))
    count = lambda condition: F.size(F.filter("pairs", condition))
    makes = F.size(F.filter("made", lambda m: m == 1))
    return games.withColumn("pairs", pairs).select(
        "player_id",
        count(lambda p: p["before"] == 1).alias("after_make"),
        count(lambda p: (p["before"] == 1) & (p["now"] == 1)).alias("makes_after_make"),
        count(lambda p: p["before"] == 0).alias("after_miss"),
        count(lambda p: (p["before"] == 0) & (p["now"] == 1)).alias("makes_after_miss"),
        (makes * (makes - 1) / F.size("made")).alias("expected"),
    ).groupBy("player_id").agg(
        *[F.sum(c).alias(c) for c in ("after_make", "makes_after_make", "after_miss", "makes_after_miss")],
        F.sum("expected").alias("expected_makes_after_make"),
    )


def expected_points(rows: DataFrame) -> Column:
    """The points that one model over all players' feature rows expects of a shot."""
    kinds = cut_lineage(cells(rows, labels=["shot_value"]), "shot_kinds")
    encoder = CategoryEncoder.fit(kinds, weight="n")
    return linear_score(encoder, fit_linear(kinds, encoder, "shot_value", reg=REG))


def player_points_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's points beyond what one model for all players expects of the same shots."""
    rows = feature_rows(labelled_shots(spark, data_dir))
    players = rows.groupBy("player_id").agg(
        F.count("*").alias("attempts"), F.sum("shot_value").cast("long").alias("points"), F.sum(expected_points(rows)).alias("expected_points")
    )
    return players.withColumn("points_over_expected", F.col("points") - F.col("expected_points"))


def selected_season_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points over expected per shot of each all-star, in seasons with a selection against the others.

    Shots are summed up by player and season before they meet the selections.
    """
    rows = feature_rows(labelled_shots(spark, data_dir))
    seasons = rows.groupBy("player_id", F.col("season_1").alias("year")).agg(
        F.count("*").alias("n"), F.sum(F.col("shot_value") - expected_points(rows)).alias("over")
    )
    selections = read_selections(spark, data_dir).distinct()
    stars = seasons.join(selections.select("player_id").distinct(), "player_id", "left_semi")
    stars = stars.join(selections.withColumn("selected", F.lit(True)), ["player_id", "year"], "left")
    selected = F.coalesce("selected", F.lit(False))
    total = lambda c, condition: F.sum(F.when(condition, F.col(c)).otherwise(0))
    players = stars.groupBy("player_id").agg(
        total("n", selected).alias("attempts_selected"), total("n", ~selected).alias("attempts_other"),
        F.try_divide(total("over", selected), total("n", selected)).alias("over_expected_selected"),
        F.try_divide(total("over", ~selected), total("n", ~selected)).alias("over_expected_other"),
    )
    return players.withColumn("lift", F.col("over_expected_selected") - F.col("over_expected_other"))


def allstar_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every other player, the all-star who takes the most similar mix of shots."""
    counts = feature_rows(read_shots(spark, data_dir)).groupBy("player_id", *FEATURE_COLUMNS).agg(F.count("*").alias("n"))
    counts = cut_lineage(counts, "player_kinds")
    kinds = number_rows(counts.select(*FEATURE_COLUMNS).distinct(), list(FEATURE_COLUMNS), "shot_kinds")
    stars = read_selections(spark, data_dir).select("player_id", F.lit(True).alias("is_known")).distinct()
    counts = counts.join(kinds, list(FEATURE_COLUMNS)).join(stars, "player_id", "left")
    found = most_alike(counts.select(
        F.col("player_id").alias("member"), F.col("at").alias("kind"), "n", F.coalesce("is_known", F.lit(False)).alias("is_known")
    ))
    return found.select(F.col("member").alias("player_id"), "attempts", "most_alike", "similarity")


def with_defence(shots: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``defence``: the game's other team, null unless the shooter's team is exactly one of both."""
    shots = shots.join(broadcast_if_small(teams.select("team_id", "abbreviation")), "team_id", "left")
    own, home, away = F.col("abbreviation"), F.col("home_team"), F.col("away_team")
    defence = F.when((own == home) & (own != away), away).when((own == away) & (own != home), home)
    return shots.withColumn("defence", defence).drop("abbreviation")


def shooter_and_defence_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each shooter and each defence adds to a shot's points, beside the kind of shot."""
    shots = with_defence(labelled_shots(spark, data_dir), read_teams(spark, data_dir))
    faced = cut_lineage(cells(shots, by=["player_id", "defence"], labels=["shot_value"]), "faced_shots")
    encoder = CategoryEncoder.fit(faced, weight="n")
    faced = faced.filter("defence is not null")
    defences = CategoryEncoder.fit(faced, ["defence"], weight="n")
    if not defences.labels[0]:
        return spark.createDataFrame([], "role string, member string, attempts bigint, effect double")
    slots = F.concat(encoder.set_slots(), F.array(defences.index_expr("defence") + encoder.n_slots))
    fit = fit_effects(faced, "player_id", slots, F.col("shot_value"), F.col("n"), REG)
    teams = [
        ("defence", defences.labels[0][slot - encoder.n_slots], round(n), float(effect))
        for slot, n, effect in zip(fit.slots, fit.n_rows, fit.effects, strict=True) if slot >= encoder.n_slots
    ]
    shooters = fit.members.select(F.lit("shooter").alias("role"), F.col("player_id").cast("string").alias("member"), F.col("n_rows").alias("attempts"), "effect")
    return shooters.unionByName(spark.createDataFrame(teams, shooters.schema))
