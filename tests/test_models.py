"""Model fits against hand-computed examples and brute-force solvers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from brute import elastic_net, logistic, ridge
from cohortlens.functions.labels import with_labels
from cohortlens.operators.features import CategoryEncoder, cells, feature_rows
from cohortlens.operators.models import fit_linear
from cohortlens.plans import classifier, value_models
from cohortlens.sources.tables import read_shots


@pytest.fixture(scope="module")
def one_slot(spark):
    """x = 0, 0, 1, 1 and y = 0, 2, 2, 3 as a categorical column whose level 'a' is x = 1."""
    rows = [("b", "z", "p", 0), ("b", "z", "p", 2), ("a", "z", "p", 2), ("a", "z", "p", 3)]
    df = spark.createDataFrame(rows, "action_type string, zone_name string, zone_range string, y int")
    # The vocabulary also sees a row these fits do not, so zone_name and zone_range get
    # a slot that is constant over the fitted rows.
    vocab_rows = spark.createDataFrame(
        rows + [("a", "w", "q", 0)], "action_type string, zone_name string, zone_range string, y int"
    )
    enc = CategoryEncoder.fit(vocab_rows)
    return cells(df, labels=["y"]), enc


@pytest.mark.parametrize(
    "mix,coef,intercept",
    [(0.0, 1.373920, 1.063040), (0.5, 1.338582, 1.080709), (1.0, 1.3, 1.1)],
)
def test_penalized_linear_examples(one_slot, mix, coef, intercept):
    data, enc = one_slot
    fit = fit_linear(data, enc, label="y", reg=0.1, mix=mix)
    named = dict(zip(fit.features, fit.coefficients))
    assert named["action_type_a"] == pytest.approx(coef, abs=1e-6)
    assert fit.intercept == pytest.approx(intercept, abs=1e-6)
    # zone_name_z and zone_range_p are 1 on every fitted row: constant, so 0.
    assert named["zone_name_z"] == 0.0
    assert named["zone_range_p"] == 0.0


def test_empty_selection_fails_clearly(one_slot):
    data, enc = one_slot
    with pytest.raises(ValueError, match="empty"):
        fit_linear(data.where(F.lit(False)), enc, label="y")


def design(spark, data_dir):
    shots = feature_rows(with_labels(read_shots(spark, data_dir)))
    enc = CategoryEncoder.fit(shots)
    pdf = enc.encode(shots).select("features", "shot_outcome", "shot_value").toPandas()
    x = np.array(pdf["features"].tolist(), dtype=float)
    return enc, x, pdf["shot_outcome"].to_numpy(float), pdf["shot_value"].to_numpy(float)


def test_logistic_fit_matches_exact_minimizer(spark, small_dir):
    enc, x, y, _ = design(spark, small_dir)
    beta, b = logistic(x, y, 0.1)
    got = {r.feature: r.coefficient for r in classifier.logistic_fit(spark, small_dir).collect()}
    expected = dict(zip(enc.feature_names, beta))
    expected["(intercept)"] = b
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-3, abs=1e-4), k


def test_cohort_ridge_matches_closed_form(spark, small_dir):
    from cohortlens.plans.prepare import flagged_shots

    flagged = feature_rows(flagged_shots(spark, small_dir))
    enc = CategoryEncoder.fit(flagged)
    pdf = enc.encode(flagged).select("features", "shot_value", "is_all_star").toPandas()
    x = np.array(pdf["features"].tolist(), dtype=float)
    got = value_models.cohort_ridge_fit(spark, small_dir).collect()
    intercepts = {r.is_all_star: r for r in value_models.model_intercepts(spark, small_dir).collect()}
    for cohort in (0, 1):
        mask = pdf["is_all_star"].to_numpy() == cohort
        beta, b = ridge(x[mask], pdf["shot_value"].to_numpy(float)[mask], 0.1)
        expected = dict(zip(enc.feature_names, beta))
        for r in got:
            if r.is_all_star == cohort:
                assert r.coefficient == pytest.approx(expected[r.feature], abs=1e-9)
        assert intercepts[cohort].intercept == pytest.approx(b, abs=1e-9)
        assert intercepts[cohort].n_rows == int(mask.sum())


def test_elastic_net_matches_coordinate_descent(spark, small_dir):
    enc, x, _, v = design(spark, small_dir)
    beta, b = elastic_net(x, v, 0.1, 0.5)
    got = {r.feature: r.coefficient for r in value_models.elastic_net_fit(spark, small_dir).collect()}
    assert got["(intercept)"] == pytest.approx(b, rel=1e-4, abs=1e-5)
    for name, value in zip(enc.feature_names, beta):
        assert got[name] == pytest.approx(value, rel=1e-4, abs=1e-5), name


def test_predicted_points_reconcile_with_actual(spark, small_dir):
    for r in value_models.predicted_vs_actual(spark, small_dir).collect():
        assert r.predicted_points == pytest.approx(r.actual_points, rel=1e-6)


def test_comparison_has_one_row_per_slot(spark, small_dir):
    from cohortlens.plans.encoding import feature_slots

    slots = {r.feature for r in feature_slots(spark, small_dir).collect()}
    rows = value_models.compare_coefficients(spark, small_dir).collect()
    assert len(rows) == len(slots) and {r.feature for r in rows} == slots
    for r in rows:
        assert r.difference == pytest.approx(r.coef_all_star - r.coef_other)
