"""Physical plans: no Python on rows, pruned scans, broadcast roster joins, top-k sorts."""

from __future__ import annotations

import re

import pytest

from cohortlens.plans import encoding, estimates, reports, value_models


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


ROW_QUERIES = [
    reports.total_shots,
    reports.label_shots,
    reports.flag_allstar_shots,
    reports.flag_allstar_by_season,
    reports.shot_label_summary,
    reports.player_shot_summary,
    reports.team_shot_summary,
    reports.top_scorers,
    reports.unmatched_roster_names,
    encoding.train_test_split,
    encoding.encode_features,
    encoding.index_categories,
    estimates.stratified_sample_by_cohort,
    estimates.approx_top_action_types,
    value_models.cohort_ridge_predict,
]


@pytest.mark.parametrize("query", ROW_QUERIES, ids=lambda q: q.__name__)
def test_no_python_on_rows(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(reports.label_shots(spark, small_dir))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", text)[0]
    assert sorted(c.split(":")[0] for c in read.split(",")) == sorted(
        ["event_type", "shot_type", "game_id", "game_event_id", "loaded_at"]
    )
    count_plan = plan_text(reports.total_shots(spark, small_dir))
    assert "ReadSchema: struct<>" in count_plan


def ancestors(text: str, needle: str) -> list[str]:
    """Lines on the path from the plan's root to the first line containing ``needle``."""
    lines = text.splitlines()
    index = next(i for i, line in enumerate(lines) if needle in line)
    depth = len(lines[index]) - len(lines[index].lstrip(" :+-"))
    chain = []
    for line in reversed(lines[:index]):
        d = len(line) - len(line.lstrip(" :+-"))
        if d < depth:
            chain.append(line)
            depth = d
    return chain


def test_roster_join_is_broadcast_and_shots_are_not_shuffled(spark, small_dir):
    df = reports.flag_allstar_shots(spark, small_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in final
    path = ancestors(final, "shot_attempts.parquet")
    assert any("BroadcastHashJoin" in line for line in path)
    assert not any("Exchange" in line for line in path)


def test_top_k_is_not_a_global_sort(spark, small_dir):
    text = plan_text(reports.top_scorers(spark, small_dir))
    assert "TakeOrderedAndProject" in text


def test_filters_reach_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    from cohortlens.plans.prepare import flagged_shots

    df = flagged_shots(spark, small_dir).where(F.col("season_1") == 2024)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(season_1,2024\)", plan_text(df))


def test_cells_aggregate_partially_before_the_only_shuffle(spark, small_dir):
    from cohortlens.operators.features import FEATURE_COLUMNS, cells
    from cohortlens.operators.sampling import split_flag
    from cohortlens.plans.prepare import flagged_shots

    df = cells(split_flag(flagged_shots(spark, small_dir)), FEATURE_COLUMNS, by=("is_all_star", "is_training"),
               labels=("shot_outcome", "shot_value"))
    text = plan_text(df)
    assert "partial_count(1)" in text
    path = ancestors(text, "shot_attempts.parquet")
    exchanges = [line for line in path if "Exchange" in line]
    assert len(exchanges) == 1 and "hashpartitioning(is_all_star" in exchanges[0]
    scan = next(line for line in text.splitlines() if "shot_attempts.parquet" in line)
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1).split(",")
    assert len(columns) == 9


def test_preview_rows_are_rows_of_the_table(spark, small_dir):
    rows = reports.shot_preview(spark, small_dir)
    shown = spark.createDataFrame(rows.collect(), rows.schema)
    assert shown.count() == 20
    assert shown.exceptAll(reports.shot_preview(spark, small_dir, 2**31 - 1)).isEmpty()
