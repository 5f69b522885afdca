"""Hash splits and stratified samples: fixed values, bounds and partition independence."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortlens.operators.sampling import hash_bucket, split_flag, stratified_sample
from cohortlens.plans import encoding, estimates, reports


def test_hash_bucket_values(spark):
    df = spark.range(1, 9).select(F.col("id").cast("string").alias("k"))
    got = [r.b for r in df.select(hash_bucket(F.col("k"), "42").alias("b")).orderBy("k").collect()]
    assert got == [68, 95, 26, 47, 48, 33, 7, 48]


def test_split_ignores_partitioning_and_order(spark, medium_dir):
    shots = spark.read.parquet(f"{medium_dir}/shot_attempts.parquet")
    keys = ["game_id", "game_event_id", "loaded_at"]
    a = split_flag(shots).select(*keys, "is_training")
    b = split_flag(shots.repartition(13).orderBy(F.rand(7))).select(*keys, "is_training")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_split_share_and_copies_together(spark, medium_dir):
    df = encoding.train_test_split(spark, medium_dir)
    n = df.count()
    share = df.where("is_training").count() / n
    assert abs(share - 0.8) <= 2 / math.sqrt(n)
    sides = df.groupBy("game_id", "game_event_id", "loaded_at").agg(F.count_distinct("is_training").alias("k"))
    assert sides.where("k > 1").count() == 0
    for key in ("season_1", "team_id"):
        shots = spark.read.parquet(f"{medium_dir}/shot_attempts.parquet")
        joined = split_flag(shots).groupBy(key).agg(F.count("*").alias("n"), F.avg(F.col("is_training").cast("double")).alias("s"))
        for r in joined.where("n >= 1000").collect():
            assert abs(r.s - 0.8) <= 2 / math.sqrt(r.n)


def test_stratified_sample_bounds_and_determinism(spark, medium_dir):
    sample = estimates.stratified_sample_by_cohort(spark, medium_dir)
    sizes = {r.is_all_star: r.n_shots for r in reports.cohort_sizes(spark, medium_dir).collect()}
    got = {r.is_all_star: r["count"] for r in sample.groupBy("is_all_star").count().collect()}
    for cohort, n in sizes.items():
        assert abs(got[cohort] - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1
    again = estimates.stratified_sample_by_cohort(spark, medium_dir)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0


def test_sample_is_a_submultiset_even_for_a_hot_copy_group(spark):
    # Made-up rows: one row copied 5,000 times next to 100 distinct rows.
    hot = spark.range(5000).select(F.lit(1).alias("g"), F.lit("hot").alias("v"))
    rest = spark.range(100).select(F.lit(0).alias("g"), F.col("id").cast("string").alias("v"))
    df = hot.unionByName(rest)
    sample = stratified_sample(df, ["g"], 0.1, chunk=97)
    assert sample.exceptAll(df).count() == 0
    n_hot = sample.where("g = 1").count()
    assert abs(n_hot - 500) <= 1


def test_stratified_sample_keeps_season_shares(spark, medium_dir):
    from cohortlens.plans.prepare import flagged_shots

    population = flagged_shots(spark, medium_dir).groupBy("is_all_star", "season_1").count().collect()
    sample = estimates.stratified_sample_by_cohort(spark, medium_dir).groupBy("is_all_star", "season_1").count().collect()
    pop = {(r.is_all_star, r.season_1): r["count"] for r in population}
    got = {(r.is_all_star, r.season_1): r["count"] for r in sample}
    for cohort in (0, 1):
        pop_total = sum(v for (c, _), v in pop.items() if c == cohort)
        got_total = sum(v for (c, _), v in got.items() if c == cohort)
        for (c, season), n in pop.items():
            if c != cohort:
                continue
            share, sample_share = n / pop_total, got.get((c, season), 0) / got_total
            assert share / 2 <= sample_share <= share * 2


def test_sample_leaves_values_as_they_are(spark):
    from pyspark.sql import functions as F

    from cohortlens.operators.sampling import stratified_sample

    rows = spark.range(2000).selectExpr("id game_id", "1 game_event_id", "timestamp'2024-01-01' loaded_at", "-0.0D loc_x", "id % 2 g")
    sample = stratified_sample(rows, ["g"], 0.5, key=["game_id", "game_event_id", "loaded_at"])
    values = [r.loc_x for r in sample.collect()]
    assert 900 < len(values) < 1100 and all(str(v) == "-0.0" for v in values)
    copies = stratified_sample(rows.limit(1).withColumn("n", F.explode(F.array_repeat(F.lit(1), 100_000))), ["g"], 0.1)
    assert 9_999 <= copies.count() <= 10_001


def test_rows_without_copies_are_dropped_before_they_are_grouped(spark):
    rows = spark.range(20_000).select("id", (F.col("id") % 2).alias("g"))
    rows = rows.unionAll(rows.where("id < 2000"))
    sample = stratified_sample(rows, ["g"], 0.1, key=["id"])
    assert abs(sample.count() - 2_200) < 200 and abs(sample.where("id < 2000").count() - 400) < 80
    plan = sample._jdf.queryExecution().optimizedPlan().toString()
    assert "__bits" in plan[plan.index("first("):]
