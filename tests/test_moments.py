"""Models from cross-products equal brute-force solvers, for all groups at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from brute import elastic_net, ridge
from cohortlens.operators.features import CategoryEncoder, cells
from cohortlens.operators.models import fit_linear
from cohortlens.operators.moments import Moments, add_up, fit_groups, pair_sums, tuning_errors
from cohortlens.plans import value_models

SLOTS = 6


def sums_of(spark, x, y, groups=None):
    rows = [(int(g), [int(s) for s in np.flatnonzero(r)], float(v)) for g, r, v in zip(groups if groups is not None else np.zeros(len(y)), x, y)]
    table = spark.createDataFrame(rows, "g int, s array<int>, y double")
    return pair_sums(table, ["g"], F.col("s"), F.col("y"), F.lit(1))


def invented(seed, rows=400):
    """Indicators of which one slot is always set, one never, and two are equal."""
    draw = np.random.default_rng(seed)
    x = (draw.random((rows, SLOTS)) < [0.5, 0.2, 0.05, 0.3, 1.0, 0.0]).astype(float)
    return x, np.round(x[:, 0] * 2 - x[:, 2] + draw.normal(size=rows), 2)


@pytest.mark.parametrize("reg,mix", [(0.1, 0.0), (0.01, 0.5), (0.1, 1.0), (0.001, 0.5), (5.0, 1.0)])
def test_fits_equal_brute_force(spark, reg, mix):
    x, y = invented(3)
    groups = np.arange(len(y)) % 3
    found = {r.g: r.fit for r in fit_groups(add_up(sums_of(spark, x, y, groups), ["g"]), reg, mix).collect()}
    for g in range(3):
        mine = groups == g
        beta, intercept = elastic_net(x[mine], y[mine], reg, mix) if mix else ridge(x[mine], y[mine], reg)
        got = np.zeros(SLOTS)
        got[found[g].slots] = found[g].coefficients
        assert got == pytest.approx(beta, abs=1e-9) and found[g].intercept == pytest.approx(intercept, abs=1e-9)
        assert found[g].n_rows == mine.sum()


def test_errors_on_other_rows(spark):
    (x, y), (other, points) = invented(1), invented(2, 100)
    other[:, 5] = 1.0  # a slot that the training rows never set
    train, test = (add_up(sums_of(spark, *rows), ["g"], name) for rows, name in (((x, y), "train"), ((other, points), "test")))
    found = tuning_errors(train.join(test, "g"), [(0.1, 0.0), (0.01, 1.0)]).first().rmse
    for got, (reg, mix) in zip(found, [(0.1, 0.0), (0.01, 1.0)]):
        beta, intercept = elastic_net(x, y, reg, mix)
        assert got == pytest.approx(np.sqrt(np.mean((points - intercept - other @ beta) ** 2)), abs=1e-9)


def test_groups_without_spread():
    entries = [(-2, -2, 4.0), (-2, -1, 8.4), (-1, -1, 17.64), (-2, 0, 2.0), (-1, 0, 4.2)]
    coefficients, intercept = Moments.of(*map(np.array, zip(*entries))).fit(0.1, 0.0)
    assert list(coefficients) == [0.0] and intercept == pytest.approx(2.1)


def test_a_model_for_each_of_many_groups(spark):
    rows = spark.range(60_000).select(
        (F.col("id") % 10_000).alias("player"), F.col("id"), F.when(F.col("id") % 10_000 == 7, F.lit("Jump"))
        .otherwise(F.element_at(F.array(*map(F.lit, ["Jump", "Dunk", "Hook"])), (F.xxhash64("id") % 3 + 3).cast("int") % 3 + 1)).alias("action_type"),
        F.when(F.xxhash64("id", F.lit(1)) % 2 == 0, "left").otherwise("right").alias("zone_name"), F.lit("near").alias("zone_range"),
        (F.abs(F.xxhash64("id", F.lit(2))) % 4).cast("int").alias("shot_value"),
    ).cache()
    found = value_models.fit_each(rows, "player")
    by_player = {}
    for r in found.where("player < 10 or player = 9999").collect():
        by_player.setdefault(r.player, {})[r.feature] = r.coefficient
    assert found.where("feature = '(intercept)'").count() == 10_000
    encoder = CategoryEncoder.fit(rows)
    for player in (0, 7, 9999):
        one = fit_linear(cells(rows.where(F.col("player") == player), labels=["shot_value"]), encoder)
        expected = dict(one.coefficient_rows(with_intercept=True))
        assert all(by_player[player].get(name, 0.0) == pytest.approx(value, abs=1e-6) for name, value in expected.items())
    assert not any(name.startswith("action_type") for name in by_player[7])


def test_player_models_are_their_own(spark, small_dir):
    models = value_models.player_value_models(spark, small_dir)
    shots = value_models.labelled_shots(spark, small_dir).where("action_type is not null and zone_name is not null and zone_range is not null")
    assert models.select("player_id").distinct().count() == shots.select("player_id").distinct().count()
    assert models.groupBy("player_id", "feature").count().where("count > 1").isEmpty()
    single = shots.groupBy("player_id").agg(F.count("*").alias("n"), F.max("shot_value").alias("v")).where("n = 1")
    alone = models.join(single, "player_id")
    assert alone.where("feature <> '(intercept)' or coefficient <> v").isEmpty()
