"""Curation, row checks and the approximate reports against exact answers and bounds."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import functions as F

from cohortlens.operators.curate import latest_per_key, read_curated, upsert_latest
from cohortlens.operators.quality import passing_rows
from cohortlens.plans import estimates


def test_upsert_in_batches_equals_latest_of_all(spark, medium_dir, tmp_path):
    shots = spark.read.parquet(f"{medium_dir}/shot_attempts.parquet")
    expected = latest_per_key(shots)
    path = str(tmp_path / "curated")
    # Batches in an arbitrary order, with one batch loaded twice (a rerun).
    parts = shots.randomSplit([0.3, 0.3, 0.4], seed=3)
    for part in [parts[2], parts[0], parts[0], parts[1]]:
        upsert_latest(part, path)
    got = read_curated(spark, path)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_an_older_version_never_replaces_a_newer_one(spark, tmp_path):
    import datetime as dt

    from cohortlens.sources.tables import SHOT_SCHEMA

    def record(event, day):
        values = {f.name: None for f in SHOT_SCHEMA.fields}
        values.update(game_id=1, game_event_id=2, event_type=event, loaded_at=dt.datetime(2024, 1, day))
        return tuple(values[f.name] for f in SHOT_SCHEMA.fields)

    path = str(tmp_path / "curated")
    upsert_latest(spark.createDataFrame([record("Missed Shot", 5)], SHOT_SCHEMA), path)
    upsert_latest(spark.createDataFrame([record("Made Shot", 1)], SHOT_SCHEMA), path)
    rows = read_curated(spark, path).collect()
    assert [r.event_type for r in rows] == ["Missed Shot"]


def test_passing_rows_have_no_fault(spark, odd_dir):
    shots = spark.read.parquet(f"{odd_dir}/shot_attempts.parquet")
    ok = passing_rows(shots)
    assert ok.where(~F.col("event_type").isin("Made Shot", "Missed Shot")).count() == 0
    assert ok.where(F.col("player_name").isNull() | F.col("action_type").isNull()).count() == 0


def test_approx_distinct_players_within_five_percent(spark, medium_dir):
    exact = dict(
        duckdb.sql(
            f"SELECT season_1, count(DISTINCT player_id) FROM '{medium_dir}/shot_attempts.parquet' GROUP BY 1"
        ).fetchall()
    )
    for r in estimates.approx_distinct_players_by_season(spark, medium_dir).collect():
        assert abs(r.approx_players - exact[r.season_1]) <= 0.05 * exact[r.season_1]


def test_quantiles_within_rank_bound(spark, medium_dir):
    from cohortlens.plans.prepare import flagged_shots

    pdf = flagged_shots(spark, medium_dir).select("is_all_star", "shot_distance").toPandas().dropna()
    for r in estimates.approx_distance_quantiles_by_cohort(spark, medium_dir).collect():
        values = sorted(pdf[pdf.is_all_star == r.is_all_star].shot_distance.tolist())
        n = len(values)
        for q, got in zip((0.25, 0.5, 0.75, 0.9), (r.p25, r.p50, r.p75, r.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
        assert r.p25 <= r.p50 <= r.p75 <= r.p90


def test_frequent_actions_bounds(spark, odd_dir):
    rows = duckdb.sql(f"SELECT action_type, count(*) FROM '{odd_dir}/shot_attempts.parquet' GROUP BY 1").fetchall()
    n = sum(c for _, c in rows)
    exact = {a: c for a, c in rows if a is not None}
    got = {r.action_type: r.approx_rows for r in estimates.approx_top_action_types(spark, odd_dir).collect()}
    for a, c in exact.items():
        if c >= 0.01 * n:
            assert a in got
        if c < 0.009 * n:
            assert a not in got
    for a, c in got.items():
        assert abs(c - exact[a]) <= 0.001 * n
