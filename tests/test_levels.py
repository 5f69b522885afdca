"""Vocabularies as tables number and encode rows like the small encoder, also with very many levels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.features import CategoryEncoder, feature_rows
from cohortlens.operators.levels import LevelTable, dense, extend_levels, fit_points, score_points
from cohortlens.plans import encoding
from cohortlens.sources.tables import RECORD_KEY, read_shots


@pytest.mark.parametrize("frequent", [1_000_000, 3, 0])
def test_equals_the_small_encoder(spark, odd_dir, frequent):
    shots = read_shots(spark, odd_dir)
    small, table, rows = CategoryEncoder.fit(shots), LevelTable.fit(shots), feature_rows(shots)
    key = lambda df, *more: sorted(map(str, df.select(*RECORD_KEY, *more).collect()))
    numbers = [f"{c}_index" for c in small.columns]
    assert key(table.index(rows, frequent=frequent), *numbers) == key(small.index(rows), *numbers)
    encoded = table.encode(rows, frequent=frequent).withColumn("features", dense(F.col("slots"), table.n_slots))
    assert encoded.columns == [*rows.columns, "slots", "features"]
    assert key(encoded, "features") == key(small.encode(rows), "features")
    assert sorted(map(tuple, table.slots().collect())) == sorted(small.slot_list())


def test_a_million_levels(spark):
    rows = spark.range(1_200_000).select(
        "id", F.when(F.col("id") < 1_000_000, F.concat(F.lit("level "), "id")).otherwise("common").alias("a"), (F.col("id") % 2).cast("string").alias("b")
    )
    table = LevelTable.fit(rows, ["a", "b"])
    assert table.sizes == {"a": 1_000_001, "b": 2} and table.n_slots == 1_000_001
    encoded = table.encode(rows, frequent=1_000)
    plan = encoded._jdf.queryExecution().toString()
    assert len(plan) < 200_000
    common = encoded.where("a = 'common'").agg(F.min(F.get("slots", F.lit(0))), F.max(F.get("slots", F.lit(0))), F.count("*")).first()
    assert tuple(common) == (0, 0, 200_000)
    assert encoded.where("a <> 'common'").select(F.get("slots", F.lit(0)).alias("s")).where("s between 1 and 999999").distinct().count() == 999_999
    assert encoded.count() == 1_200_000


def test_odd_tables(spark):
    rows = spark.createDataFrame([("x", None), (None, "y")], "a string, b string")
    table = LevelTable.fit(rows, ["a", "b"])
    assert table.n_slots == 0 and table.slots().isEmpty()
    assert [r.slots for r in table.encode(rows).collect()] == [[], []]
    known = LevelTable.fit(spark.createDataFrame([("x", "y"), ("x", "z"), ("w", "z")], "a string, b string"), ["a", "b"])
    assert sorted(map(tuple, known.index(rows).collect()), key=str) == [("x", None, 0, None), (None, "y", None, 1)]


def test_dictionary_grows_without_renumbering(spark):
    seasons = {2020: "bbbaac", 2021: "ddcea", 2022: "zzzzae"}
    known = None
    versions = {}
    for season, levels in seasons.items():
        rows = spark.createDataFrame([(level,) for level in levels], "a string")
        new = extend_levels(known, rows, season, ["a"])
        known = new if known is None else known.union(new)
        versions[season] = {r.level: (r.level_index, r.first_season) for r in known.collect()}
    assert versions[2020] == {"b": (0, 2020), "a": (1, 2020), "c": (2, 2020)}
    assert versions[2021] == versions[2020] | {"d": (3, 2021), "e": (4, 2021)}
    assert versions[2022] == versions[2021] | {"z": (5, 2022)}


def test_saved_model_scores_rows_with_new_levels(spark):
    old = spark.createDataFrame([("a", "x", 2), ("a", "x", 3), ("b", "x", 0), ("b", "y", 0)], "p string, q string, points int")
    known = extend_levels(None, old, 2020, ["p", "q"])
    model = fit_points(old, known, F.col("points"), ["p", "q"])
    new = spark.createDataFrame([("a", "x"), ("b", "y"), ("new", "x")], "p string, q string")
    grown = known.union(extend_levels(known, new, 2021, ["p", "q"]))
    before = {r.p: r.expected_points for r in score_points(new, known, model, ["p", "q"]).collect()}
    after = {r.p: r.expected_points for r in score_points(new, grown, model, ["p", "q"]).collect()}
    assert before == after and before["a"] > before["new"] > before["b"]


def test_growing_dictionary_of_shots(spark, odd_dir):
    found = encoding.growing_level_dictionary(spark, odd_dir).collect()
    rows = feature_rows(read_shots(spark, odd_dir)).select("season_1", "action_type", "zone_name", "zone_range").collect()
    for column in ("action_type", "zone_name", "zone_range"):
        order, first = [], {}
        for season in sorted({r.season_1 for r in rows}):
            counts = {}
            for r in rows:
                if r.season_1 == season:
                    counts[r[column]] = counts.get(r[column], 0) + 1
            new = sorted((level for level in counts if level not in first), key=lambda level: (-counts[level], level.encode()))
            order += new
            first |= dict.fromkeys(new, season)
        assert {r.level: (r.level_index, r.first_season) for r in found if r["column"] == column} == {
            level: (i, first[level]) for i, level in enumerate(order)
        }
