"""CSV readers and the N-way union."""

from __future__ import annotations

import pytest

from cohortlens.operators.combine import union_all


def test_union_all_by_name_and_position(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "v string, k int")
    assert sorted(tuple(r) for r in union_all([a, b]).collect()) == [(1, "x"), (2, "y"), (2, "y")]
    c = spark.createDataFrame([(3, "z")], "k int, v string")
    assert union_all([a, c], by_name=False).count() == 2
    with pytest.raises(ValueError):
        union_all([])


def test_roster_match_candidates_on_made_up_names(spark):
    import unicodedata

    from cohortlens.operators.cohort import match_candidates

    # Made-up names: composed and decomposed accents, a trailing space, a stray capital.
    composed = "Lia Marčić"
    decomposed = unicodedata.normalize("NFD", composed)
    shots = spark.createDataFrame(
        [(composed,), (composed,), (decomposed,), (composed + " ",), ("Oto Kell",), ("Oto Kella",)], "player_name string"
    )
    roster = spark.createDataFrame([("Lia Mar?i?", 2020), ("Oto KellB", 2021), ("Oto Kell", 2022)], "player string, year int")
    got = sorted(tuple(r) for r in match_candidates(roster, shots).collect())
    assert got == sorted(
        [
            ("Lia Mar?i?", composed, 2, "accents"),
            ("Lia Mar?i?", decomposed, 1, "accents"),
            ("Lia Mar?i?", composed + " ", 1, "accents"),
            ("Oto KellB", "Oto Kell", 1, "stray_capital"),
        ]
    )
