"""Connected components of a graph of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage


def smallest_neighbours(links: DataFrame) -> DataFrame:
    """Every ``a`` with its smallest ``b``, as ``m``.

    Written as a table, so that a join with it can split a node that has much of all links.
    """
    return cut_lineage(links.groupBy("a").agg(F.min("b").alias("m")), "smallest")


def large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = smallest_neighbours(both).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")


def small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    least = smallest_neighbours(links)
    moved = links.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, as columns ``node`` and ``component`` (smallest node).

    ``links`` has two columns of node ids. Null ends, links of a node to itself and repeated links
    change nothing. Nodes without links are left out. Every step keeps at most one row for each
    link, so a node with very many links needs no single task to hold them.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    current = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(a.isNotNull() & b.isNotNull() & (a != b))
    current = cut_lineage(current.distinct(), "links")
    before = None
    while True:
        current = cut_lineage(small_star(large_star(current).distinct()).distinct(), "links")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
