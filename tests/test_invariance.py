"""Results do not depend on how the input is split into files or ordered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import classifier, encoding, estimates, study, value_models

TABLES = ("shot_attempts", "allstar_roster", "teams", "season_file_lines")


@pytest.fixture(scope="module")
def shuffled_dir(spark, small_dir, tmp_path_factory):
    out = tmp_path_factory.mktemp("shuffled")
    for t in TABLES:
        df = spark.read.parquet(f"{small_dir}/{t}.parquet")
        df.repartition(5).orderBy(F.rand(11)).repartition(3).write.parquet(str(out / f"{t}.parquet"))
    return str(out)


def rows(df, digits=9):
    def norm(v):
        return round(v, digits) if isinstance(v, float) else v

    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize(
    "query",
    [
        encoding.train_test_split,
        encoding.cohort_split,
        estimates.stratified_sample_by_cohort,
        encoding.category_vocabulary,
        classifier.shot_make_classifier,
        value_models.cohort_value_comparison,
        value_models.top_differences_abs,
    ],
    ids=lambda q: q.__name__,
)
def test_same_result_on_reshuffled_files(spark, small_dir, shuffled_dir, query):
    assert rows(query(spark, small_dir)) == rows(query(spark, shuffled_dir))


def test_end_to_end_report_is_consistent(spark, small_dir):
    report = {(r.section, r.metric): r.value for r in study.shot_study_end_to_end(spark, small_dir).collect()}
    labels = {m: v for (s, m), v in report.items() if s == "labels"}
    assert labels["made_shots"] + labels["missed_shots"] == labels["total_shots"]
    total_rows = spark.read.parquet(f"{small_dir}/shot_attempts.parquet").count()
    assert labels["total_shots"] == total_rows + labels["season_file_records"]
    classifier_rows = {m: v for (s, m), v in report.items() if s == "classifier"}
    assert classifier_rows["tp"] + classifier_rows["fp"] + classifier_rows["fn"] + classifier_rows["tn"] == classifier_rows["held_out_rows"]
    top = [m for (s, m) in report if s == "top_differences_abs"]
    assert 0 < len(top) <= 10
    for cohort in (0, 1):
        predicted = report[("value_models", f"cohort_{cohort}_predicted_points")]
        assert predicted == pytest.approx(report[("value_models", f"cohort_{cohort}_actual_points")], rel=0.1)
