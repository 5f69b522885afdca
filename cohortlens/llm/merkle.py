"""A Merkle tree over the rows of a dataset: one digest for each group of rows, one for all.

Rows become leaves, and runs of sixteen nodes become their parent until one node is left. The tree
is cut into blocks of a few thousand leaves. A first pass reduces every block to its top node, and
the few nodes above the blocks are joined level by level. Then leaves and the outer nodes that their
proofs need are cogrouped by block, where one task finishes the inner nodes, writes out each row's
proof and folds it. Blocks hold a bounded number of leaves, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.ranking import number_rows
from cohortlens.session import broadcast_if_small, cut_lineage

FAN = 16
INNER_LEVELS = 3
BLOCK = FAN**INNER_LEVELS


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of values one after another, each as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parent_digest(nodes: str) -> str:
    """The digest of nodes, given as their hexadecimal digests one after another."""
    return sha256(nodes.encode()).hexdigest()


def inner_nodes(leaves: list[str], size: int) -> list[list[str]]:
    """The leaves of a block and the levels above them, up to its top node.

    ``size`` is the number of leaves of the whole group: a block of a larger group has INNER_LEVELS
    levels, also if few leaves are left for it.
    """
    levels = [leaves]
    while len(levels) <= INNER_LEVELS if size > BLOCK else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([parent_digest("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
    return levels


def reduce_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """The top node of each group's part in a block."""
    tops = []
    for tree, part in rows.groupby("tree"):
        part, size = part.sort_values("place"), int(part["size"].iloc[0])
        top = inner_nodes(part["leaf"].tolist(), size)[-1][0]
        tops.append((part["block"].iloc[0], tree, part["place"].iloc[0] // BLOCK, -(-size // BLOCK), top))
    return pd.DataFrame(tops, columns=["block", "tree", "at", "size", "digest"])


def outer_levels(nodes: DataFrame) -> list[DataFrame]:
    """Levels of the trees above ``nodes`` (tree, at, size, digest), until each has a single node.

    ``size`` is the number of nodes of the tree on that level; ``digests`` lists the children.
    """
    levels = [nodes]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        run = levels[-1].filter("size > 1").groupBy("tree", F.expr(f"at div {FAN}").alias("at"), F.expr(f"(size + {FAN - 1}) div {FAN}").alias("size"))
        children = F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"]
        parents = run.agg(children.alias("digests")).withColumn("digest", F.sha2(F.array_join("digests", ""), 256))
        levels.append(cut_lineage(parents, "nodes"))
    return levels


def tree_tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of every tree."""
    tops = [level.filter("size = 1").select("tree", "digest") for level in levels]
    return tops[0] if len(tops) == 1 else tops[0].union(tree_tops(levels[1:]))


def outer_proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The siblings on the way up from each node of the lowest level: (tree, at, proof).

    ``above`` has the ``proof`` that continues from the top of each tree. Nodes inherit what their
    parent has, so that no node is joined to more than its sixteen children.
    """
    known = None
    for level, nodes in reversed(list(enumerate(levels))):
        tops = nodes.filter("size = 1").select("tree", "at").join(above, "tree")
        if known is not None:
            parents = levels[level + 1].select("tree", "at", "digests", F.posexplode("digests").alias("i", "digest")).join(known, ["tree", "at"])
            left, right = F.slice("digests", F.lit(1), F.col("i")), F.slice("digests", F.col("i") + 2, F.lit(FAN))
            siblings = F.array(F.array_join(left, ""), F.array_join(right, ""))
            tops = tops.union(parents.select("tree", F.col("at") * FAN + F.col("i"), F.concat(siblings, "proof")))
        known = tops
    return known


def finish_block(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of the leaves of one block, and the root that each leaf as claimed leads to."""
    above = {(tree, at): (list(proof), subroot, root) for tree, at, proof, subroot, root in outer[["tree", "at", "proof", "subroot", "root"]].itertuples(index=False)}
    return pd.DataFrame(_prove(rows, above), columns=["id", "leaf", "subroot", "root", "proof", "folded_root"])


def _prove(rows: pd.DataFrame, above: dict) -> Iterator[tuple]:
    for tree, part in rows.groupby("tree"):
        part = part.sort_values("place")
        outer, subroot, root = above[tree, part["place"].iloc[0] // BLOCK]
        levels = inner_nodes(part["leaf"].tolist(), int(part["size"].iloc[0]))
        proofs = [outer]
        for nodes in reversed(levels[:-1]):
            runs = ["".join(nodes[i : i + FAN]) for i in range(0, len(nodes), FAN)]
            width = len(nodes[0])
            proofs = [[runs[i // FAN][: i % FAN * width], runs[i // FAN][(i % FAN + 1) * width :], *proofs[i // FAN]] for i in range(len(nodes))]
        for row, leaf, claimed, proof in zip(part["id"], part["leaf"], part["claimed"], proofs, strict=True):
            yield row, leaf, subroot, root, proof, fold(claimed, proof)


def fold(leaf: str, proof: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for left, right in zip(proof[::2], proof[1::2], strict=True):
        leaf = parent_digest(left + leaf + right)
    return leaf


def prove_rows(rows: DataFrame, row_id: str, group: str, leaf: Column, claimed: Column | None = None) -> DataFrame:
    """Build the tree over all rows and prove every row in it.

    ``leaf`` is the recorded digest of a row and ``claimed`` that of the row as it is found now (by
    default the same). Leaves of a ``group`` are ordered by ``row_id`` and reduced to its ``subroot``;
    subroots, ordered by group, are reduced to ``root``. Nulls come first in both orders.

    Returns ``row_id``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``folded_root``. A proof lists, from
    the leaf upwards, the siblings left and right of the node on each level, as hexadecimal digests one
    after another. ``folded_root`` is what ``claimed`` and the proof lead to: it equals ``root`` only if the
    row is as recorded. Rows with the same id are leaves of their own, ordered by digest. A table without
    rows has no root and gives no rows. Other columns are left out, so their names do not matter.
    """
    key, kind = F.col(f"`{row_id}`"), rows.schema[row_id].dataType
    table = rows.select(key.alias("id"), F.col(f"`{group}`").alias("group"), leaf.alias("leaf"), (leaf if claimed is None else claimed).alias("claimed"))
    # The last column tells rows apart that are equal in all others, so that they can be spread.
    table = cut_lineage(table.withColumn("copy", F.monotonically_increasing_id()), "leaves")
    leaves = number_rows(table, ["group", "id", "leaf", "copy"], "ordered_leaves")
    groups = number_rows(leaves.groupBy("group").agg(F.min("at").alias("start"), F.count("*").alias("size")), ["group"], "groups")
    groups = groups.select(F.col("group").alias("of"), "start", "size", F.col("at").alias("tree"))
    place = F.col("at") - F.col("start")
    placed = leaves.join(broadcast_if_small(groups), F.col("group").eqNullSafe(F.col("of"))).select(
        # Small groups that begin within the same stretch of leaves share a block.
        F.expr(f"(start + (at - start) div {BLOCK} * {BLOCK}) div {BLOCK}").alias("block"),
        "tree", place.alias("place"), "size", F.col("id").cast("string").alias("id"), "leaf", "claimed",
    )
    tops = placed.select("block", "tree", "place", "size", "leaf").groupBy("block").applyInPandas(
        reduce_blocks, "block long, tree long, at long, size long, digest string"
    )
    tops = cut_lineage(tops, "blocks")
    levels = outer_levels(tops)
    subroots = cut_lineage(tree_tops(levels), "subroots")
    n_groups = F.lit(subroots.count()).cast("long")
    roots = outer_levels(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), n_groups.alias("size"), "digest"))
    root = tree_tops(roots).select(F.col("digest").alias("root"))
    start = root.select(F.lit(0).cast("long").alias("tree"), F.array().cast("array<string>").alias("proof"))
    above = outer_proofs(roots, start).select(F.col("at").alias("tree"), "proof")
    outer = outer_proofs(levels, above).join(subroots.withColumnRenamed("digest", "subroot"), "tree").join(F.broadcast(root))
    outer = tops.select("block", "tree", "at").join(outer, ["tree", "at"])
    found = placed.groupBy("block").cogroup(cut_lineage(outer, "outer_nodes").groupBy("block")).applyInPandas(
        finish_block, "id string, leaf string, subroot string, root string, proof array<string>, folded_root string"
    )
    return found.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", row_id)
