"""Saved models score new shots as brute force does; the backtest fits on earlier seasons only."""

from __future__ import annotations

import random

import brute
import numpy as np
import pytest
from pyspark.ml import PipelineModel

from cohortlens.operators.features import CategoryEncoder
from cohortlens.plans.seasons import backtest_seasons, fit_shot_scorer, score_shots

SCHEMA = "season_1 int, is_all_star int, action_type string, zone_name string, zone_range string, shot_outcome int, shot_value int"


@pytest.fixture(scope="module")
def past():
    """Made-up shots of three seasons; one level is new in the last season, one row lacks its season."""
    draw = random.Random(3)
    rows = []
    for i in range(600):
        season = 2019 + i % 3
        action = draw.choice(["Dunk", "Hook", "Jump"] + ["Tip"] * (season == 2021))
        made = int(draw.random() < {"Dunk": 0.9, "Hook": 0.5}.get(action, 0.35))
        rows.append((season, i % 2, action, draw.choice(["Left", "Right"]), "Near", made, made * draw.choice([2, 3])))
    return rows + [(None, 0, "Dunk", "Left", "Near", 1, 2), (2018, 1, None, "Left", "Near", 1, 2)]


def matrix(encoder: CategoryEncoder, rows: list) -> np.ndarray:
    at = {c: i for i, c in enumerate(("action_type", "zone_name", "zone_range"), 2)}
    return np.array([[float(r[at[c]] == level) for _, c, level, _ in encoder.slot_list()] for r in rows])


def test_saved_models_score_new_shots(spark, tmp_path, past):
    history = spark.createDataFrame(past, SCHEMA)
    fit_shot_scorer(history).write().save(str(tmp_path / "scorer"))
    new = [(1, "Dunk", "Left", "Near"), (2, "Jump", "Right", "Near"), (3, "Tip", "Left", "Near"), (4, "dunk", "Left", "Near"), (5, "Dunk", None, "Near")]
    shots = spark.createDataFrame(new, "id int, action_type string, zone_name string, zone_range string")
    scored, aside = score_shots(PipelineModel.load(str(tmp_path / "scorer")), shots)
    assert sorted((r.id, r.reason) for r in aside.collect()) == [(4, "unknown:action_type"), (5, "missing:zone_name")]

    rows = [r for r in past if r[2]]
    encoder = CategoryEncoder.fit(history)
    x, ask = matrix(encoder, rows), matrix(encoder, [(0, *r) for r in new[:3]])
    beta, b = brute.logistic(x, np.array([r[5] for r in rows], float), 0.1)
    gamma, c = brute.ridge(x, np.array([r[6] for r in rows], float), 0.1)
    got = sorted((r.id, r.make_probability, r.expected_points) for r in scored.collect())
    assert [g[0] for g in got] == [1, 2, 3]
    assert np.allclose([g[1] for g in got], 1 / (1 + np.exp(-(ask @ beta + b))), rtol=1e-3)
    assert np.allclose([g[2] for g in got], ask @ gamma + c, rtol=1e-3)


def test_backtest_equals_brute_force(spark, past):
    history = spark.createDataFrame(past, SCHEMA)
    encoder = CategoryEncoder.fit(history)
    got = {(r.test_season, r.is_all_star): r for r in backtest_seasons(history).collect()}
    assert set(got) == {(s, c) for s in (2020, 2021) for c in (0, 1)}
    for (season, cohort), r in got.items():
        rows = [x for x in past if x[0] and x[2] and x[1] == cohort]
        before, now = [x for x in rows if x[0] < season], [x for x in rows if x[0] == season]
        y, z = (np.array([x[6] for x in part], float) for part in (before, now))
        beta, b = brute.ridge(matrix(encoder, before), y, 0.1)
        error = z - matrix(encoder, now) @ beta - b
        assert (r.train_rows, r.test_rows) == (len(before), len(now))
        assert r.rmse == pytest.approx(np.sqrt((error**2).mean()), rel=1e-4)
        assert r.r2 == pytest.approx(1 - (error**2).sum() / ((z - z.mean()) ** 2).sum(), abs=1e-4)
        assert r.baseline_rmse == pytest.approx(np.sqrt(((z - y.mean()) ** 2).mean()), rel=1e-9)
