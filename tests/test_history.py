"""Versions with their periods, and totals as they stood at past months' starts."""

from __future__ import annotations

import datetime as dt

from cohortlens.operators.history import totals_as_known, with_periods

UTC = dt.timezone.utc


def day(month, number, hour=0):
    return dt.datetime(2024, month, number, hour, tzinfo=UTC)


def known(spark, rows):
    table = spark.createDataFrame(rows, "id int, season int, amount int, loaded_at timestamp")
    found = totals_as_known(with_periods(table, ["id"]), ["season"], ["amount"])
    return sorted((r.as_of.month, r.season, r.known, r.amount) for r in found.collect())


def test_corrections_change_later_months_only(spark):
    rows = [
        (1, 2023, 2, day(1, 5)), (1, 2023, 2, day(1, 5)),  # a copy
        (1, 2023, 3, day(3, 1)),  # at a month's start, so known from the next one
        (2, 2023, 1, day(1, 6)), (2, 2024, 1, day(1, 7)),  # moved to another season within a month
        (3, 2025, 4, day(2, 9)), (3, 2024, 4, day(4, 9)),  # leaves a season empty
    ]
    before = known(spark, rows[:-1])
    assert before == [(2, 2023, 1, 2), (2, 2024, 1, 1), (3, 2023, 1, 2), (3, 2024, 1, 1), (3, 2025, 1, 4),
                      (4, 2023, 1, 3), (4, 2024, 1, 1), (4, 2025, 1, 4)]
    assert known(spark, rows) == before + [(5, 2023, 1, 3), (5, 2024, 2, 5)]


def test_no_versions(spark):
    assert known(spark, []) == []
