"""Vocabulary, slots, indexes and indicator vectors on a small made-up shot table."""

from __future__ import annotations

import pytest

from cohortlens.functions.labels import outcome, shot_value
from cohortlens.operators.features import CategoryEncoder, cells, feature_rows

# Made-up shots for the test: (shot_id, season, player, event, shot type, action, zone, range).
TOY = [
    (1, 2020, "Ana Ruiz", "Made Shot", "3PT Field Goal", "Jump", "Center", "Far"),
    (2, 2020, "Ana Ruiz", "Missed Shot", "3PT Field Goal", "Jump", "Left", "Far"),
    (3, 2021, "Ana Ruiz", "Made Shot", "2PT Field Goal", "Layup", "Center", "Near"),
    (4, 2020, "Bo Marić", "Made Shot", "2PT Field Goal", "Dunk", "Center", "Near"),
    (5, 2021, "Bo Marić", "Missed Shot", "2PT Field Goal", "Jump", "Left", "Near"),
    (6, 2020, "Cy Dunn", "Made Shot", None, "Layup", "Center", "Near"),
    (7, 2021, "Cy Dunn", None, "3PT Field Goal", "Jump", "Left", "Far"),
    (8, 2021, None, "made shot", "2PT Field Goal", "Dunk", "Center", "Near"),
]
TOY_SCHEMA = (
    "shot_id int, season int, player_name string, event_type string, shot_type string, "
    "action_type string, zone_name string, zone_range string"
)


@pytest.fixture(scope="module")
def toy(spark):
    return spark.createDataFrame(TOY, TOY_SCHEMA)


def by_id(df, column):
    return [r[column] for r in df.orderBy("shot_id").collect()]


def test_labels(toy):
    labelled = toy.select("shot_id", outcome().alias("o"), shot_value().alias("v"))
    assert by_id(labelled, "o") == [1, 0, 1, 1, 0, 1, 0, 0]
    assert by_id(labelled, "v") == [3, 0, 2, 2, 0, 2, 0, 0]


def test_vocabulary_orders_by_count_then_string(toy):
    enc = CategoryEncoder.fit(toy)
    assert enc.labels == (("Jump", "Dunk", "Layup"), ("Center", "Left"), ("Near", "Far"))
    assert enc.counts[0] == (4, 2, 2)


def test_slots_are_named_from_levels_with_baseline_dropped(toy, spark):
    enc = CategoryEncoder.fit(toy)
    names = [r["feature"] for r in enc.slots(spark).orderBy("slot").collect()]
    assert names == ["action_type_Jump", "action_type_Dunk", "zone_name_Center", "zone_range_Near"]
    # Pairing a full level list with slots by position would put Layup in slot 2.
    assert "action_type_Layup" not in names


def test_vectors_and_indexes(toy):
    enc = CategoryEncoder.fit(toy)
    vectors = ["".join(str(int(x)) for x in v) for v in by_id(enc.encode(toy), "features")]
    assert vectors == ["1010", "1000", "0011", "0111", "1001", "0011", "1000", "0111"]
    indexed = enc.index(toy)
    assert by_id(indexed, "action_type_index") == [0, 0, 2, 1, 0, 2, 0, 1]


def test_fit_on_cells_equals_fit_on_rows(toy):
    collapsed = cells(toy, labels=["event_type"])
    assert CategoryEncoder.fit(collapsed, weight="n") == CategoryEncoder.fit(toy)


def test_null_or_unseen_level_fails_and_skip_drops(toy, spark):
    enc = CategoryEncoder.fit(toy)
    unseen = spark.createDataFrame([(9, "Hook", "Center", "Near")], "shot_id int, action_type string, zone_name string, zone_range string")
    with pytest.raises(Exception):
        enc.index(unseen).collect()
    assert enc.index(unseen, handle_invalid="skip").count() == 0


def test_single_level_column_has_no_slot(spark):
    one = spark.createDataFrame([("a", "x", "p"), ("b", "x", "q")], "action_type string, zone_name string, zone_range string")
    enc = CategoryEncoder.fit(one)
    assert enc.feature_names == ["action_type_a", "zone_range_p"]
    assert sorted(r.features for r in enc.encode(one).collect()) == [[0.0, 0.0], [1.0, 1.0]]


def test_feature_rows_drop_nulls(spark):
    df = spark.createDataFrame([("a", None, "p"), ("b", "x", "q")], "action_type string, zone_name string, zone_range string")
    assert feature_rows(df).count() == 1


def test_linear_expression_is_the_dot_product(toy):
    enc = CategoryEncoder.fit(toy)
    coefs = [0.5, -1.0, 2.0, 0.25]
    scored = by_id(enc.encode(toy).withColumn("s", enc.linear_expr(coefs, 1.0)), "s")
    vectors = by_id(enc.encode(toy), "features")
    for s, v in zip(scored, vectors):
        assert s == pytest.approx(1.0 + sum(a * b for a, b in zip(v, coefs)))


def test_ties_use_code_point_order(spark):
    # 'Z' (U+005A) sorts before 'a' (U+0061) and 'é' (U+00E9) after both.
    df = spark.createDataFrame([("é", "x", "p"), ("a", "y", "q"), ("Z", "x", "p")], "action_type string, zone_name string, zone_range string")
    assert CategoryEncoder.fit(df).labels[0] == ("Z", "a", "é")


def test_many_levels(spark):
    df = spark.range(1500).selectExpr("lpad(id, 4, '0') action_type", "'x' zone_name", "'p' zone_range")
    enc = CategoryEncoder.fit(df)
    assert enc.n_slots == 1499
    rows = enc.index(enc.encode(df.where("id % 499 = 1"))).collect()
    assert len(rows) == 4
    for r in rows:
        i = int(r.action_type)
        assert r.action_type_index == i and r.features == [float(k == i) for k in range(1499)]


def test_pipeline_model_equals_encode(toy, spark):
    from pyspark.ml.functions import vector_to_array

    enc = CategoryEncoder.fit(toy)
    ours = by_id(enc.encode(toy), "features")
    model = enc.to_pipeline_model(spark)
    theirs = by_id(model.transform(toy).withColumn("features", vector_to_array("features")), "features")
    assert [list(v) for v in ours] == [list(v) for v in theirs]
