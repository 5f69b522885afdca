"""Expected points against sums over single rows, and the laws of the skill queries."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from brute import ridge
from cohortlens.operators.alike import most_alike
from cohortlens.operators.cohort import COHORT
from cohortlens.operators.effects import fit_effects
from cohortlens.operators.features import FEATURE_COLUMNS, CategoryEncoder, feature_rows
from cohortlens.plans import skill
from cohortlens.plans.prepare import flagged_shots, labelled_shots
from cohortlens.sources.tables import read_selections, read_teams


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_points_over_expected_add_up_to_nothing(spark, data_root, folder):
    found = skill.player_points_over_expected(spark, f"{data_root}/{folder}")
    total = found.agg(F.sum("points_over_expected"), F.sum("points"), F.sum("attempts")).first()
    assert abs(total[0]) <= 1e-6 * total[1]
    assert total[2] == feature_rows(flagged_shots(spark, f"{data_root}/{folder}")).count()


def test_effects_add_up_to_the_lead(spark, small_dir):
    effects = skill.allstar_gap_decomposition(spark, small_dir).agg(F.sum(F.col("selection_effect") + F.col("making_effect"))).first()[0]
    means = {r[0]: r[1] for r in feature_rows(flagged_shots(spark, small_dir)).groupBy(COHORT).agg(F.avg("shot_value")).collect()}
    assert effects == pytest.approx(means[1] - means[0], abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_selected_and_other_seasons_add_up_to_points_over_expected(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    lift = {r.player_id: r for r in skill.selected_season_lift(spark, data_dir).collect()}
    players = {r.player_id: r for r in skill.player_points_over_expected(spark, data_dir).collect()}
    selected = {(r.player_id, r.year) for r in read_selections(spark, data_dir).collect()}
    assert set(lift) == {player for player, _ in selected} & set(players)
    shots = feature_rows(labelled_shots(spark, data_dir)).select("player_id", "season_1").toPandas()
    shots["selected"] = [key in selected for key in zip(shots.player_id, shots.season_1, strict=True)]
    counts = shots.groupby(["player_id", "selected"]).size()
    for player, row in lift.items():
        assert (row.attempts_selected, row.attempts_other) == (counts.get((player, True), 0), counts.get((player, False), 0))
        total = row.attempts_selected * (row.over_expected_selected or 0) + row.attempts_other * (row.over_expected_other or 0)
        assert total == pytest.approx(players[player].points_over_expected, abs=1e-6)
        assert (row.lift is None) == (not row.attempts_selected or not row.attempts_other)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shooter_and_defence_effects_equal_one_dense_model(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = {(r.role, r.member): (r.attempts, r.effect) for r in skill.shooter_and_defence_effects(spark, data_dir).collect()}
    shots = feature_rows(labelled_shots(spark, data_dir))
    encoder = CategoryEncoder.fit(shots)
    names = {r.team_id: r.abbreviation for r in read_teams(spark, data_dir).collect()}
    table = encoder.encode(shots).select("features", "player_id", "team_id", "home_team", "away_team", "shot_value").toPandas()
    sides = [{t for t in (home, away) if t != names.get(team)} if names.get(team) in (home, away) else set()
             for team, home, away in zip(table.team_id, table.home_team, table.away_team, strict=True)]
    table["defence"] = [next(iter(s)) if len(s) == 1 else None for s in sides]
    table = table[table.defence.notna()]
    players, defences = pd.get_dummies(table.player_id.astype(str)), pd.get_dummies(table.defence)
    x = np.hstack([np.stack(table.features), players, defences]).astype(float)
    effects = ridge(x, table.shot_value.to_numpy(float), 0.1)[0][encoder.n_slots:]
    keys = [("shooter", p) for p in players] + [("defence", d) for d in defences]
    assert set(found) == set(keys)
    for key, effect, attempts in zip(keys, effects, x[:, encoder.n_slots:].sum(axis=0), strict=True):
        assert found[key] == (attempts, pytest.approx(effect, abs=1e-8))


@pytest.mark.parametrize("rows", [[(1, 0, 2.0), (1, 1, 0.0)], [(1, 0, 2.0), (2, 1, 2.0)]])
def test_effects_of_an_only_member_or_of_equal_labels_are_zero(spark, rows):
    table = spark.createDataFrame(rows, "member bigint, slot int, y double")
    fit = fit_effects(table, "member", F.array("slot"), F.col("y"), F.lit(1), 0.1)
    assert {r.effect for r in fit.members.collect()} == {0.0}


def test_most_alike_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("cohortlens.operators.alike.KNOWN_BLOCK", 2)
    monkeypatch.setattr("cohortlens.operators.alike.OTHER_BLOCK", 2)
    # Members from 10 are known; 12 and 11 have the same mix, and nobody known has kind 9.
    mixes = {1: {0: 3, 1: 1}, 2: {9: 4}, 3: {1: 5}, 4: {0: 1, 9: 1}, 10: {0: 1}, 12: {0: 6, 1: 2}, 11: {0: 3, 1: 1}, 13: {1: 7, 2: 7}, 14: {2: 1}}
    rows = [(m, k, n, m >= 10) for m, mix in mixes.items() for k, n in mix.items()]
    table = spark.createDataFrame(rows, "member bigint, kind bigint, n bigint, is_known boolean")
    found = {r.member: (r.attempts, r.most_alike, r.similarity) for r in most_alike(table).collect()}
    assert found == {
        1: (4, 11, pytest.approx(1)), 2: (4, None, 0), 3: (5, 13, pytest.approx(0.5**0.5)), 4: (2, 10, pytest.approx(0.5**0.5)),
    }
    nobody = {r.member: (r.most_alike, r.similarity) for r in most_alike(table.filter("not is_known")).collect()}
    assert nobody == {m: (None, 0) for m in (1, 2, 3, 4)}
