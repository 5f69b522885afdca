"""Histogram sort: even sizes, gapless slots, groups together, any distribution of keys."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.sharding import shard_by_size


def deal(rows, shards, **more):
    found = shard_by_size(rows, F.col("g"), F.col("i"), F.col("size"), shards, **more).collect()
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in found:
        slots[r.shard].append((r.slot, r.g if r.g is not None else -(2**63), r.i))
        sizes[r.shard] += r["size"] or 0
    for members in slots.values():
        members.sort()
        assert [m[0] for m in members] == list(range(len(members)))
        assert [m[1:] for m in members] == sorted(m[1:] for m in members)
    in_order = [m[1:] for s in sorted(slots) for m in sorted(slots[s])]
    assert in_order == sorted(in_order)
    return found, sizes


@pytest.mark.parametrize("group", ["id", "hash(id)", "cast(id / 1e4 as long)", "if(id % 3 = 0, 7, id * id * id)", "cast(null as long)"])
def test_even_for_any_distribution(spark, group):
    rows = spark.range(30_000).selectExpr(f"{group} g", "id i", "id % 7 + 1 size")
    found, sizes = deal(rows, 8)
    assert len(found) == 30_000
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 0.005 * sum(sizes.values()) / 8 + 14


def test_several_tasks_for_a_shard_give_the_same_rows(spark):
    rows = spark.range(5_000).selectExpr("hash(id) g", "id i", "10 size")
    one, _ = deal(rows, 3)
    many, _ = deal(rows.repartition(7), 3, partition_bytes=2_000)
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_small_groups_stay_whole(spark):
    rows = spark.range(40_000).selectExpr("id div 4 g", "id i", "1 size")
    found, _ = deal(rows, 8)
    assert all(len({r.shard for r in found if r.g == g}) == 1 for g in {found[i].g for i in range(0, 40_000, 997)})
    shards = defaultdict(set)
    for r in found:
        shards[r.g].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_odd_tables(spark):
    rows = spark.createDataFrame([(1, 1, 5, "a"), (1, 1, 5, "a"), (2, None, None, "b")], "g int, i int, size int, shard string")
    found = shard_by_size(rows, F.col("g"), F.col("i"), F.col("size"), 4)
    assert found.columns == ["g", "i", "size", "shard", "slot"] and found.count() == 3
    assert shard_by_size(rows.limit(0), F.col("g"), F.col("i"), F.col("size"), 4).count() == 0
