"""Names a few edits apart equal those of a plain comparison of all pairs."""

from __future__ import annotations

import random

from cohortlens.operators.similar_names import similar_names
from cohortlens.plans import reports


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_equals_comparing_all_pairs(spark):
    draw = random.Random(4)
    invented = lambda: "".join(draw.choices("aбé𝒳", k=draw.randrange(7)))
    left, right = [invented() for _ in range(120)] + [None], [invented() for _ in range(150)] + [None, "long name " * 10]
    for edits in (0, 1, 2):
        found = similar_names(*(spark.createDataFrame([(n,) for n in names], "n string") for names in (left, right)), edits).collect()
        close = {(a, b, distance(a, b)) for a in left if a is not None for b in right if b is not None}
        assert len(found) == len(set(found)) and set(map(tuple, found)) == {c for c in close if c[2] <= edits}


def test_roster_names(spark, small_dir):
    unmatched = {r.player for r in reports.unmatched_roster_names(spark, small_dir).collect()}
    shooters = {r[0] for r in spark.read.parquet(f"{small_dir}/shot_attempts.parquet").select("player_name").distinct().collect()} - {None}
    found = {tuple(r) for r in reports.misspelled_roster_names(spark, small_dir).collect()}
    assert found == {(a, b, distance(a, b)) for a in unmatched for b in shooters if distance(a, b) <= 2} and found
