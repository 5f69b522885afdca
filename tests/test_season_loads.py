"""Loads appear as a whole, once, and what a stopped load left is never read."""

from __future__ import annotations

import pytest
from cohortlens.sources.season_loads import publish_lines, read_manifest


def same_rows(a, b):
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_file_without_records(spark, tmp_path):
    # A made-up file of a header and a blank line.
    lines = spark.createDataFrame([("a.csv", 1, "PLAYER_NAME"), ("a.csv", 2, " \r")], "file_name string, line_no int, text string")
    publish_lines(spark, lines, str(tmp_path))
    assert [tuple(r)[:5] for r in read_manifest(spark, str(tmp_path)).collect()] == [("a.csv", 2, 0, 0, 2)]
