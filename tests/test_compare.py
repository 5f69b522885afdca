"""Comparison reports: top-k orders, ties, nulls and counts."""

from __future__ import annotations

from cohortlens.operators.compare import count_higher, higher_features, rank_coefficients, top_differences


def comparison(spark, diffs):
    rows = [(f, 0.0, 0.0, d) for f, d in diffs]
    return spark.createDataFrame(rows, "feature string, coef_all_star double, coef_other double, difference double")


DIFFS = [("a", 0.5), ("b", -0.5), ("c", 0.0), ("d", -0.75)]


def features(df):
    return [r.feature for r in df.orderBy("rank").collect()]


def test_top_k_examples(spark):
    c = comparison(spark, DIFFS)
    assert features(top_differences(c, 2, "high")) == ["a", "c"]
    assert features(top_differences(c, 2, "low")) == ["d", "b"]
    assert features(top_differences(c, 2, "abs")) == ["d", "a"]
    assert count_higher(c).first().n_higher == 1
    assert [r.feature for r in higher_features(c).collect()] == ["a"]


def test_nulls_last_and_all_rows_when_fewer_than_k(spark):
    c = comparison(spark, DIFFS + [("e", None)])
    for by in ("high", "low", "abs"):
        got = features(top_differences(c, 10, by))
        assert len(got) == 5 and got[-1] == "e"


def test_rank_breaks_ties_by_feature(spark):
    rows = [(1, "b", 1.0), (1, "a", 1.0), (1, "c", 2.0), (0, "x", 0.5)]
    coefs = spark.createDataFrame(rows, "is_all_star int, feature string, coefficient double")
    ranked = [(r.is_all_star, r.rank, r.feature) for r in rank_coefficients(coefs).orderBy("is_all_star", "rank").collect()]
    assert ranked == [(0, 1, "x"), (1, 1, "c"), (1, 2, "a"), (1, 3, "b")]
