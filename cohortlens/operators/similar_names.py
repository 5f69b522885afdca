"""Pairs of names that are few edits apart, found by joins on equal values.

Two names at most k edits apart become equal if at most k characters are deleted from each. So every
name is keyed by what deletions can make of it, and names that share a key are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import broadcast_if_small


def without_one(name: Column) -> Column:
    """All strings that the deletion of one character makes of a name."""
    places = F.when(F.char_length(name) > 0, F.sequence(F.lit(1), F.char_length(name))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(name, 1, i - 1), F.substring(name, i + 1, F.char_length(name))))


def deletion_keys(name: Column, edits: int) -> Column:
    """Hashes of a name and of what up to ``edits`` deletions make of it."""
    last = every = F.array(name)
    for _ in range(edits):
        last = F.array_distinct(F.flatten(F.transform(last, without_one)))
        every = F.concat(every, last)
    return F.array_distinct(F.transform(every, lambda v: F.xxhash64(v)))


def similar_names(names: DataFrame, others: DataFrame, edits: int = 2) -> DataFrame:
    """Each pair of a ``name`` and an ``other`` that are at most ``edits`` apart, with the number of ``edits``.

    An edit inserts, deletes or replaces one code point; nothing is trimmed or folded. Both tables have one
    column and may repeat names; a pair is listed once. Nulls have no pairs. The keys of ``names`` are
    broadcast if they are few, so that the others, usually many more, stay where they are.
    """
    keyed = lambda table, name: table.toDF(name).where(F.col(name).isNotNull()).distinct().select(name, F.explode(deletion_keys(F.col(name), edits)).alias("key"))
    pairs = keyed(others, "other").join(broadcast_if_small(keyed(names, "name")), "key").select("name", "other").distinct()
    return pairs.withColumn("edits", F.levenshtein("name", "other")).where(F.col("edits") <= edits)
