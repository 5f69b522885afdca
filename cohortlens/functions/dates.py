"""Game-day parsing and UTC day arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Shapes a delivered game_date can take: the usual month-first form, and ISO dates.
MONTH_FIRST = r"^\d{2}-\d{2}-\d{4}$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def game_day(game_date: str | Column = "game_date") -> Column:
    """Parse ``MM-DD-YYYY``, or ``YYYY-MM-DD`` when the value has that shape; else null."""
    c = F.col(game_date) if isinstance(game_date, str) else game_date
    return (
        F.when(c.rlike(MONTH_FIRST), F.try_to_date(c, "MM-dd-yyyy"))
        .when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
    )


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start_micros(day: str | Column, plus_days: int = 0) -> Column:
    """Microseconds since the epoch of 00:00 UTC on ``day`` plus ``plus_days``."""
    c = F.col(day) if isinstance(day, str) else day
    return (F.unix_date(c).cast("long") + F.lit(plus_days)) * F.lit(MICROS_PER_DAY)
