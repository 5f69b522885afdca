"""Merkle trees and proofs equal a plain recursive build, for groups of any size."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.merkle import fold, leaf_digest, prove_rows


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """The top of a tree, and for each of its leaves the siblings on each level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i // 16 * 16 : i // 16 * 16 + 16]
            proofs[leaf].append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        nodes = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], proofs


def expected(rows):
    """rows: (id, group, text); ids are distinct."""
    groups = {}
    for i, group, text in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(group, []).append((i, h(field(i), field(text))))
    tops = {g: climb([leaf for _, leaf in members]) for g, members in groups.items()}
    root, above = climb([top for top, _ in tops.values()])
    found = {}
    for (subroot, proofs), members, outer in zip(tops.values(), groups.values(), above):
        for (i, leaf), proof in zip(members, proofs):
            found[i] = leaf, subroot, root, [side for pair in proof + outer for side in pair]
    return found


def prove(spark, rows, claimed=None, schema="i long, g string, t string"):
    frame = spark.createDataFrame(rows, schema)
    return prove_rows(frame, "i", "g", leaf_digest([F.col("i"), F.col("t")]), claimed)


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, {"a": 16, None: 17, "": 1}, {"big": 9_000, "é": 4_096, "b": 4_097, "c": 300, None: 5}, {f"g{i}": 1 + i % 3 for i in range(700)}],
)
def test_equals_a_plain_build(spark, sizes):
    rows, i = [], 0
    for group, n in sizes.items():
        for _ in range(n):
            rows.append((i * 7919 % 1_000_003, group, None if i % 11 == 0 else "" if i % 13 == 0 else f"tëxt {i}"))
            i += 1
    found = {r.i: (r.leaf, r.subroot, r.root, list(r.proof)) for r in prove(spark, rows).collect()}
    assert found == expected(rows)


def test_a_changed_row_leads_to_another_root(spark):
    rows = [(i, f"g{i % 3}", f"Text {i}") for i in range(500)]
    now = leaf_digest([F.col("i"), F.when(F.col("i") % 5 == 0, F.lower("t")).otherwise(F.col("t"))])
    for r in prove(spark, rows, now).collect():
        assert (r.folded_root == r.root) == (r.i % 5 != 0)
        claimed = h(field(r.i), field(f"text {r.i}" if r.i % 5 == 0 else f"Text {r.i}"))
        assert r.folded_root == fold(claimed, r.proof)


def test_odd_tables(spark):
    same = [(1, "a", "x")] * 40 + [(None, "a", "x"), (None, None, None), (2**60 + 1, "a", "y" * 2_000_000)]
    found = prove(spark, same).collect()
    assert len(found) == 43 and len({r.root for r in found}) == 1 and all(r.folded_root == r.root for r in found)
    assert {r.i for r in found} == {1, None, 2**60 + 1}
    assert prove(spark, []).collect() == []
    more = spark.createDataFrame([(1, "a", "x", 5)], "i long, g string, t string, size int")
    assert prove_rows(more, "i", "g", leaf_digest([F.col("t")])).columns == ["i", "leaf", "subroot", "root", "proof", "folded_root"]
