"""Repeated keys are all found, and records that came once are not grouped."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cohortlens.operators.curate import latest_per_key
from cohortlens.operators.repeats import mark_repeated


def test_every_repeated_key_is_marked_and_hardly_any_other(spark):
    keys = spark.range(40_000).select(F.when(F.col("id") % 1000 != 7, F.col("id")).alias("k"), F.lit("x").alias("a.b"))
    keys = keys.unionAll(keys.where("k % 50 = 0"))
    marked = mark_repeated(keys, ["k"], "twice")
    assert marked.columns == ["k", "a.b", "twice"] and marked.count() == keys.count()
    repeated = F.col("k").isNull() | (F.col("k") % 50 == 0)
    assert marked.where(repeated & ~F.col("twice")).count() == 0 and marked.where(~repeated & F.col("twice")).count() < 40


def test_bitmaps_are_made_where_they_are_complete(spark):
    marked = mark_repeated(spark.range(10).union(spark.range(5)), ["id"])
    assert marked.where("may_repeat").count() == 10
    plan = marked._jdf.queryExecution().executedPlan().toString()
    whole, part = plan.index("[bitmap_construct_agg"), plan.index("[partial_bitmap_construct_agg")
    assert whole < part and "Exchange" not in plan[whole:part]


def test_only_repeated_records_are_grouped(spark):
    rows = spark.range(20_000).select("id", F.lit(1).alias("loaded_at"), F.lit("first").alias("text"))
    rows = rows.unionAll(rows.where("id < 100").select("id", F.lit(2), F.lit("second")))
    latest = latest_per_key(rows, ["id"])
    assert latest.groupBy("text").count().orderBy("text").collect() == [("first", 19_900), ("second", 100)]
    # The grouping of whole rows comes after the filter on repeated keys.
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    grouped = plan[plan.index("max_by"):]
    assert re.search(r"Filter.*__bits", grouped)
