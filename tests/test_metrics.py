"""Classification and regression metrics on hand-computed cases."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.operators.metrics import (
    classification_metrics,
    confusion_counts,
    prediction_totals,
    regression_metrics,
    threshold_metrics,
)


def scored(spark, pairs):
    return spark.createDataFrame(pairs, "shot_outcome int, prediction int")


def test_standard_definitions_not_swapped(spark):
    pairs = [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 4
    m = classification_metrics(confusion_counts(scored(spark, pairs))).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (3, 1, 2, 4)
    assert m.accuracy == pytest.approx(0.7)
    assert m.precision == pytest.approx(0.75)
    assert m.recall == pytest.approx(0.6)
    assert m.f1 == pytest.approx(0.666667, abs=1e-6)


def test_confusion_has_all_four_pairs(spark):
    rows = confusion_counts(scored(spark, [(1, 1), (1, 1)])).collect()
    assert sorted((r.actual, r.predicted, r.n_rows) for r in rows) == [(0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 2)]


def test_no_positive_prediction_gives_zeros(spark):
    m = classification_metrics(confusion_counts(scored(spark, [(1, 0), (0, 0)]))).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)


def test_weights_equal_repeated_rows(spark):
    weighted = spark.createDataFrame([(1, 1, 3), (0, 1, 1), (1, 0, 2), (0, 0, 4)], "shot_outcome int, prediction int, n long")
    m = classification_metrics(confusion_counts(weighted, weight="n")).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (3, 1, 2, 4)


def test_regression_example(spark):
    df = spark.createDataFrame(
        [(1, 0, 1.0), (1, 2, 1.0), (1, 3, 2.0), (1, 0, 0.5)], "g int, shot_value int, prediction double"
    )
    m = regression_metrics(df, ["g"]).first()
    assert m.rmse == pytest.approx(0.901388, abs=1e-6)
    assert m.r2 == pytest.approx(0.518519, abs=1e-6)


def test_constant_labels_give_null_r2(spark):
    df = spark.createDataFrame([(1, 2, 1.0), (1, 2, 3.0)], "g int, shot_value int, prediction double")
    assert regression_metrics(df, ["g"]).first().r2 is None


def test_totals(spark):
    df = spark.createDataFrame([(1, 2, 1.5, 2), (1, 0, 0.5, 1)], "g int, shot_value int, prediction double, n long")
    t = prediction_totals(df, ["g"], weight="n").first()
    assert (t.predicted_points, t.actual_points) == (3.5, 4)


@pytest.mark.parametrize("labels", ["mixed", "made", "missed"])
def test_all_thresholds(spark, labels):
    draw = np.random.default_rng(5)
    score = np.round(draw.random(600), 2)
    made = {"mixed": draw.random(600) < score, "made": score >= 0, "missed": score < 0}[labels].astype(int)
    rows = spark.createDataFrame(list(zip(made.tolist(), score.tolist())), "shot_outcome int, probability double")
    got = threshold_metrics(rows.repartition(5)).first()
    if labels == "missed":
        assert tuple(got) == (None,) * 4
        return
    f1 = lambda t: 2 * (made * (score > t)).sum() / ((score > t).sum() + made.sum())
    hits, misses = score[made == 1], score[made == 0]
    gained = [((hits == s).mean(), (hits >= s).sum() / (score >= s).sum()) for s in np.unique(score)]
    assert got.precision_recall_area == pytest.approx(sum(r * p for r, p in gained))
    assert got.best_f1 == pytest.approx(max(f1(t) for t in [-1, *score])) == pytest.approx(f1(got.best_threshold))
    if labels == "made":
        assert got.roc_area is None
    else:
        above, equal = (hits[:, None] > misses).mean(), (hits[:, None] == misses).mean()
        assert got.roc_area == pytest.approx(above + equal / 2)
