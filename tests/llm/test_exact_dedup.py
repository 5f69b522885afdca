"""Exact duplicates against a plain grouping of the normalised texts."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from cohortlens.llm.exact_dedup import find_copies

LONG = "Ein Satz mit Inhalt. " * 900 + "Schluss"


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((i, text))
    out = []
    for norm, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1] or ""), m[0]))[0]
        out += [(i, keep, len(members), i == keep, hashlib.sha256(norm.encode()).hexdigest()) for i, _ in members]
    return sorted(out)


ROWS = [
    (1, "One two."), (2, "One  two."), (3, "Onetwo."), (4, None), (5, ""), (6, " \t\n\x0b\x0c\r"),
    (7, LONG), (8, LONG.replace(". ", ".\n")), (9, LONG + "!"), (10, "x" * 9000), (11, "x" * 9001),
    (12, "x" * 4500 + " " + "x" * 4500), (13, "café  "), (14, "café "), (15, "\U0001f600 a"), (16, "\U0001f600a"),
]


def test_matches_grouping(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("kept", F.lit("clash")).repartition(5)
    assert sorted(map(tuple, find_copies(docs).collect())) == expected(ROWS)


def test_identifiers_that_clash_are_replaced(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")

    def weak_at_first(chunk, salt):
        return F.substring(F.md5(F.concat(F.lit(str(salt)), chunk)), 1, 1 if salt < 2 else 32)

    assert sorted(map(tuple, find_copies(docs, identify=weak_at_first).collect())) == expected(ROWS)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a")], "doc_id long, text string")
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in find_copies(docs).collect()) == [
        (1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False)
    ]
    assert find_copies(docs.limit(0)).count() == 0


def test_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (4, "b")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in find_copies(docs).collect())
    assert found == [(0, 0, 1, True), (0, 4, 2, False), (4, 4, 2, True)]
