"""Draws of whole games: the same for any partitioning, and intervals like those of explicit resampling."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from brute import ridge
from cohortlens.operators.moments import pair_products, pair_sums
from cohortlens.operators.resampling import draw_counts, resample
from cohortlens.plans.value_models import difference_intervals


def test_counts_are_those_of_poisson_draws():
    counts = draw_counts(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 3000), 200)
    assert (counts[:, 0] == 1).all() and counts[:, 1:].mean() == pytest.approx(1, abs=0.01) and counts[:, 1:].var() == pytest.approx(1, abs=0.02)
    assert np.abs(np.corrcoef(counts[:, 1:20].T) - np.eye(19)).max() < 0.1


def test_sums_do_not_depend_on_partitioning(spark, monkeypatch):
    rows = spark.range(3_000).select((F.col("id") % 300).alias("game"), (F.col("id") % 7).cast("int").alias("k"), F.lit(2.0).alias("total"))
    found = [sorted(map(tuple, resample(rows.repartition(n), "game", ["k"], 5).collect())) for n in (1, 6)]
    assert found[0] == found[1] and len(found[0]) == 7 * 6
    assert sum(r[2] for r in found[0] if r[1] == 0) == 6_000


def test_products_need_not_be_added_up_before(spark):
    rows = spark.range(5_000).select((F.col("id") % 90).alias("game"), F.array((F.col("id") % 3).cast("int"), F.lit(5)).alias("s"), (F.col("id") % 4).alias("y"))
    parts = [rows, ["game"], F.col("s"), F.col("y"), F.lit(1)]
    found = [sorted(map(tuple, resample(of(*parts), "game", ["i", "j"], 20).collect())) for of in (pair_sums, pair_products)]
    assert found[0] == found[1] and len(found[0]) > 200


def test_intervals_equal_explicit_resampling(spark):
    draw = np.random.default_rng(8)
    games, per_game = 60, 30
    game = np.repeat(np.arange(games), per_game)
    star = draw.integers(0, 2, len(game))
    kind = draw.choice(["Dunk", "Hook", "Jump"], len(game), p=[0.2, 0.2, 0.6])
    points = draw.binomial(1, np.where(kind == "Dunk", 0.8, 0.4) + draw.normal(0, 0.1, games)[game] * star) * 2
    rows = spark.createDataFrame(
        list(zip(game.tolist(), star.tolist(), kind.tolist(), points.tolist())), "game_id long, is_all_star int, action_type string, shot_value int"
    ).withColumns({"zone_name": F.lit("near"), "zone_range": F.lit("short")})
    found = {r.feature: r for r in difference_intervals(rows, draws=400).collect()}

    names = ["Jump", *sorted({"Dunk", "Hook"}, key=lambda k: -(kind == k).sum())][:2]
    x = np.stack([kind == k for k in names], 1).astype(float)

    def difference(chosen):
        fits = [ridge(x[chosen][star[chosen] == c], points[chosen][star[chosen] == c], 0.1)[0] for c in (1, 0)]
        return fits[0] - fits[1]

    of_game = [np.flatnonzero(game == g) for g in range(games)]
    explicit = np.array([difference(np.concatenate([of_game[g] for g in draw.integers(0, games, games)])) for _ in range(2_000)])
    for k, name in enumerate(names):
        r, error = found[f"action_type_{name}"], explicit[:, k].std()
        assert r.difference == pytest.approx(difference(np.arange(len(game)))[k], abs=1e-9)
        assert r.standard_error == pytest.approx(error, rel=0.2)
        assert abs(r.low - np.quantile(explicit[:, k], 0.025)) < error / 2 and abs(r.high - np.quantile(explicit[:, k], 0.975)) < error / 2
    alone = difference_intervals(rows.where("is_all_star = 1"), draws=5).collect()
    assert len(alone) == 2 and all(tuple(r)[1:] == (None,) * 4 for r in alone)
