"""The classifier, value-comparison and tuning flows against brute force on the same split."""

from __future__ import annotations

import numpy as np
import pytest

from brute import elastic_net, logistic, ridge
from cohortlens.operators.features import CategoryEncoder, feature_rows
from cohortlens.operators.sampling import fold_column, split_flag
from cohortlens.plans import classifier, value_models
from cohortlens.plans.prepare import flagged_shots


@pytest.fixture(scope="module")
def design(spark, small_dir):
    rows = feature_rows(flagged_shots(spark, small_dir))
    enc = CategoryEncoder.fit(rows)
    rows = fold_column(split_flag(rows))
    pdf = enc.encode(rows).select("features", "shot_outcome", "shot_value", "is_all_star", "is_training", "fold").toPandas()
    x = np.array(pdf["features"].tolist(), dtype=float)
    return enc, x, pdf


def test_classifier_flow(spark, small_dir, design):
    enc, x, pdf = design
    train = pdf["is_training"].to_numpy()
    beta, b = logistic(x[train], pdf["shot_outcome"].to_numpy(float)[train], 0.1)
    prob = 1 / (1 + np.exp(-(b + x[~train] @ beta)))
    pred = (prob > 0.5).astype(int)
    actual = pdf["shot_outcome"].to_numpy()[~train]
    near = np.abs(prob - 0.5) < 1e-3
    got = classifier.shot_make_classifier(spark, small_dir).first()
    assert got.held_out_rows == int((~train).sum())
    for name, a, p in (("tp", 1, 1), ("fp", 0, 1), ("fn", 1, 0), ("tn", 0, 0)):
        exact = int(((actual == a) & (pred == p)).sum())
        assert abs(getattr(got, name) - exact) <= int(near.sum()), name
    assert abs(got.held_out_rows / len(pdf) - 0.2) <= 0.01 + 2 / np.sqrt(len(pdf))


def test_value_comparison_flow(spark, small_dir, design):
    enc, x, pdf = design
    train = pdf["is_training"].to_numpy()
    cohort = pdf["is_all_star"].to_numpy()
    y = pdf["shot_value"].to_numpy(float)
    fits = {c: ridge(x[train & (cohort == c)], y[train & (cohort == c)], 0.1)[0] for c in (0, 1)}
    got = {r.feature: r for r in value_models.cohort_value_comparison(spark, small_dir).collect()}
    assert set(got) == set(enc.feature_names)
    for j, name in enumerate(enc.feature_names):
        assert got[name].coef_all_star == pytest.approx(fits[1][j], abs=1e-8)
        assert got[name].coef_other == pytest.approx(fits[0][j], abs=1e-8)


def test_tuning_flow(spark, small_dir, design):
    enc, x, pdf = design
    train = pdf["is_training"].to_numpy()
    fold = pdf["fold"].to_numpy()
    y = pdf["shot_value"].to_numpy(float)
    grid = value_models.value_model_tuning(spark, small_dir).collect()
    assert len(grid) == 9 and sum(r.chosen for r in grid) == 1
    best = min(grid, key=lambda r: (r.mean_rmse, -r.reg_param, r.elastic_net_param))
    assert best.chosen
    for r in grid:
        if r.elastic_net_param not in (0.0, 1.0) and r.reg_param != 0.1:
            continue
        rmses = []
        for k in range(5):
            fit_rows, test_rows = train & (fold != k), train & (fold == k)
            beta, b = elastic_net(x[fit_rows], y[fit_rows], r.reg_param, r.elastic_net_param, sweeps=3000, tol=1e-11)
            rmses.append(np.sqrt(np.mean((y[test_rows] - b - x[test_rows] @ beta) ** 2)))
        assert r.mean_rmse == pytest.approx(float(np.mean(rmses)), rel=1e-4), (r.reg_param, r.elastic_net_param)


def test_best_model_holdout(spark, small_dir, design):
    enc, x, pdf = design
    train = pdf["is_training"].to_numpy()
    y = pdf["shot_value"].to_numpy(float)
    got = value_models.best_model_holdout(spark, small_dir).first()
    chosen = [r for r in value_models.value_model_tuning(spark, small_dir).collect() if r.chosen][0]
    assert (got.reg_param, got.elastic_net_param) == (chosen.reg_param, chosen.elastic_net_param)
    beta, b = elastic_net(x[train], y[train], got.reg_param, got.elastic_net_param, sweeps=3000, tol=1e-11)
    rmse = float(np.sqrt(np.mean((y[~train] - b - x[~train] @ beta) ** 2)))
    assert got.held_out_rows == int((~train).sum())
    assert got.held_out_rmse == pytest.approx(rmse, rel=1e-4)


def test_value_comparison_report_agrees_with_the_comparison(spark, small_dir):
    from cohortlens.operators.compare import top_differences

    comparison = value_models.cohort_value_comparison(spark, small_dir)
    report = value_models.value_comparison_report(spark, small_dir).collect()
    n_higher = [r.value for r in report if r.report == "higher_coefficients"]
    assert n_higher == [float(comparison.where("difference > 0").count())]
    expected_abs = [(r.rank, r.feature) for r in top_differences(comparison, 10, "abs").collect()]
    got_abs = sorted((r.rank, r.name) for r in report if r.report == "top_differences_abs")
    assert got_abs == sorted(expected_abs)
    fit = {(r.is_all_star, r.name) for r in report if r.report == "held_out_fit"}
    assert fit == {(c, m) for c in (0, 1) for m in ("rmse", "r2")}


def test_calibration_bands(spark, small_dir, design):
    enc, x, pdf = design
    train = pdf["is_training"].to_numpy()
    y = pdf["shot_outcome"].to_numpy(float)
    beta, b = logistic(x[train], y[train], 0.1)
    prob = 1 / (1 + np.exp(-(b + x[~train] @ beta)))
    bands = np.minimum(np.floor(prob * 10), 9).astype(int)
    got = {round(r.band_low * 10): r for r in classifier.classifier_calibration(spark, small_dir).collect()}
    assert sum(r.rows for r in got.values()) == int((~train).sum())
    for band, r in got.items():
        mask = bands == band
        assert abs(r.rows - int(mask.sum())) <= int((np.abs(prob * 10 - np.round(prob * 10)) < 1e-2).sum())
        assert r.made_rate == pytest.approx(r.makes / r.rows)


def test_difference_spread_against_leave_one_fold_out(spark, small_dir, design):
    enc, x, pdf = design
    train = pdf["is_training"].to_numpy()
    fold = pdf["fold"].to_numpy()
    cohort = pdf["is_all_star"].to_numpy()
    y = pdf["shot_value"].to_numpy(float)
    diffs = []
    for k in range(5):
        keep = train & (fold != k)
        b1 = ridge(x[keep & (cohort == 1)], y[keep & (cohort == 1)], 0.1)[0]
        b0 = ridge(x[keep & (cohort == 0)], y[keep & (cohort == 0)], 0.1)[0]
        diffs.append(b1 - b0)
    diffs = np.array(diffs)
    got = {r.feature: r for r in value_models.coefficient_difference_spread(spark, small_dir).collect()}
    for j, name in enumerate(enc.feature_names):
        assert got[name].fold_mean == pytest.approx(diffs[:, j].mean(), abs=1e-8)
        assert got[name].fold_sd == pytest.approx(diffs[:, j].std(ddof=1), abs=1e-8)
