"""For each member, the known member with the most similar mix of kinds.

A mix is how often a member has each kind, and two mixes are compared by the cosine of their counts.
Known members are compared with all others in blocks: a task holds one block of each side, so no
pair of members is ever shuffled, and no frequent kind brings all its members together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

# Members that a task compares at once, on either side.
KNOWN_BLOCK, OTHER_BLOCK = 500, 5_000
# Similarities closer than this count as equal.
TIE = 1e-9
FOUND = "member bigint, attempts bigint, near array<struct<known: bigint, similarity: double>>"


def compare_blocks(others: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """The most similar of a block's known members for each other one.

    Of those that tie with the best, one stays unless a smaller id is at least as similar.
    """
    known = known.sort_values("member", ignore_index=True)
    ids, squares = known["member"].to_numpy(), known["squares"].to_numpy()
    owner = np.repeat(np.arange(len(known)), known["kinds"].map(len).astype(int))
    kinds, place = np.unique(np.concatenate([np.empty(0, int), *known["kinds"]]), return_inverse=True)
    counts = np.concatenate([np.empty(0), *known["counts"]])
    found = []
    for own_kinds, own_counts, own_squares in zip(others["kinds"], others["counts"], others["squares"], strict=True):
        shared = np.isin(own_kinds, kinds)
        mix = np.zeros(len(kinds))
        mix[np.searchsorted(kinds, own_kinds[shared])] = own_counts[shared]
        similarity = np.bincount(owner, counts * mix[place], len(known)) / np.sqrt(squares * own_squares)
        highest = np.maximum.accumulate(np.concatenate([[0.0], similarity]))
        kept = (similarity > highest[:-1]) & (similarity >= highest[-1] - TIE)
        found.append([{"known": int(i), "similarity": float(s)} for i, s in zip(ids[kept], similarity[kept], strict=True)])
    return pd.DataFrame({"member": others["member"], "attempts": others["attempts"], "near": pd.Series(found, others.index, object)})


def most_alike(counts: DataFrame) -> DataFrame:
    """``member``, ``attempts``, ``most_alike`` and ``similarity`` of every member that isn't known.

    ``counts`` has one row for each ``member`` and ``kind`` (both whole numbers) with its ``n`` and whether
    the member ``is_known``. Of equally similar known members the smallest counts. Who shares no kind with
    any of them has similarity 0 and a null.
    """
    entry = F.struct("kind", F.col("n").cast("double").alias("n"))
    mixes = counts.groupBy("member", "is_known").agg(
        F.sum("n").alias("attempts"), F.sum(F.col("n").cast("double") * F.col("n")).alias("squares"), F.collect_list(entry).alias("mix")
    )
    mixes = cut_lineage(mixes.select("member", "is_known", "attempts", "squares", F.col("mix.kind").alias("kinds"), F.col("mix.n").alias("counts")), "mixes")
    size = mixes.agg(F.count_if("is_known"), F.count_if(~F.col("is_known"))).first()
    known_blocks, other_blocks = size[0] // KNOWN_BLOCK + 1, size[1] // OTHER_BLOCK + 1
    block = lambda blocks: F.pmod(F.xxhash64("member"), F.lit(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    known = mixes.filter("is_known").withColumn("a", block(known_blocks)).withColumn("b", each(other_blocks))
    others = mixes.filter("not is_known").withColumn("b", block(other_blocks)).withColumn("a", each(known_blocks))
    found = others.groupBy("a", "b").cogroup(known.groupBy("a", "b")).applyInPandas(compare_blocks, FOUND)
    near = found.groupBy("member", "attempts").agg(F.flatten(F.collect_list("near")).alias("near"))
    near = near.withColumn("similarity", F.coalesce(F.array_max("near.similarity"), F.lit(0.0)))
    ties = F.filter("near", lambda k: k["similarity"] >= F.col("similarity") - TIE)
    return near.select("member", "attempts", F.array_min(F.transform(ties, lambda k: k["known"])).alias("most_alike"), "similarity")
