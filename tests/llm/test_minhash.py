"""Near copies and connected components against brute force over all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.minhash import Similarity, find_near_copies


def components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def shingles(text, size):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    ids = sorted(sets)
    links = [
        (a, b) for k, a in enumerate(ids) for b in ids[k + 1 :]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    label = components(ids, links)
    return sorted((i, len(sets[i]), label[i], i == label[i]) for i in ids)


def family_rows():
    # Invented texts: families of copies with a few words changed, from light to heavy edits.
    draw, rows = random.Random(4), []
    word = lambda: "".join(draw.choices("abcdefghij", k=4))
    for edits in (0, 1, 1, 2, 3, 5, 8):
        base = [word() for _ in range(draw.randrange(40, 160))]
        for _ in range(25):
            copy = base.copy()
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += ["", None, " \t ", "one", "ONE", "one two", "One\ntwo", "one two three", "É", "é", "a b c d " * 4000]
    draw.shuffle(rows)
    return list(enumerate(rows, 10))


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_matches_brute_force(spark, size, percent):
    rows = family_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit(1))
    found = find_near_copies(docs, Similarity(size, percent))
    assert sorted(map(tuple, found.collect())) == expected(rows, size, percent)


def test_repeated_rows_and_missing_ids(spark):
    words = [f"w{k}" for k in range(60)]
    text, near = " ".join(words), " ".join([*words[:59], "other"])
    rows = [(3, text), (3, text), (5, near), (5, near), (None, text), (None, "a text of its own"), (None, None)]
    found = find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), Similarity(3, 85))
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found.collect()) == [
        (0, 0, True), (0, 0, True), (0, 3, False), (3, 3, True), (3, 3, True), (5, 3, False), (5, 3, False)
    ]


def test_empty_table(spark):
    assert find_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_match_brute_force(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 50)]
    links += [(draw.randrange(200, 400), draw.randrange(200, 400)) for _ in range(120)] + [(7, 7), (3, 0)]
    frame = spark.createDataFrame(links + [(None, 5)], "x long, y long")
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert dict(map(tuple, connected_components(frame).collect())) == components(linked, [x for x in links if x[0] != x[1]])
