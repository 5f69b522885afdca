"""Cohort membership: roster keys, the membership flag and cohort selection.

Names are matched byte for byte. A roster is small next to the event table, so the
flag is a left join against the roster's distinct keys, broadcast once its size is
checked; the event side is never shuffled, which keeps a hot shooter from landing on
one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import broadcast_if_small

COHORT = "is_all_star"
NAME_MATCH = {"player_name": "player"}
NAME_AND_SEASON_MATCH = {"player_name": "player", "season_1": "year"}


def distinct_members(roster: DataFrame, keys: Sequence[str] = ("player",)) -> DataFrame:
    """Each distinct key combination once; repeated roster records collapse."""
    return roster.select(*keys).distinct()


def members_table(roster: DataFrame, keys: Sequence[str] = ("player", "year")) -> DataFrame:
    """Distinct (player, year) selections with the number of records behind each."""
    return roster.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_records"))


def flag_members(
    events: DataFrame,
    roster: DataFrame,
    on: Mapping[str, str] = NAME_MATCH,
    out: str = COHORT,
) -> DataFrame:
    """Add ``out`` = 1 when the event's key columns equal some roster row's, else 0.

    ``on`` maps event columns to roster columns. Roster keys are deduplicated first,
    so the event row count never changes; a null key never matches.
    """
    keys = (
        roster.select(*[F.col(r).alias(e) for e, r in on.items()])
        .dropna(subset=list(on))
        .distinct()
        .withColumn(f"__{out}", F.lit(1))
    )
    joined = events.join(broadcast_if_small(keys), on=list(on), how="left")
    flag = F.coalesce(F.col(f"__{out}"), F.lit(0)).alias(out)
    return joined.select(*[F.col(c) for c in events.columns if c != out], flag)


def select_cohort(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value``."""
    return df.where(F.col(column) == F.lit(value))


def unmatched_members(
    roster: DataFrame, events: DataFrame, roster_key: str = "player", event_key: str = "player_name",
    year: str = "year",
) -> DataFrame:
    """Roster keys equal to no non-null event key, with record count and year span.

    The event side is reduced to its distinct keys before the anti join, so only one
    row per name crosses the shuffle.
    """
    names = events.select(F.col(event_key).alias(roster_key)).where(F.col(roster_key).isNotNull()).distinct()
    summary = roster.groupBy(roster_key).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min(year).cast("int").alias("first_year"),
        F.max(year).cast("int").alias("last_year"),
    )
    return summary.join(names, on=roster_key, how="left_anti")


def loose_name_key(name: Column) -> Column:
    """A matching key that ignores trailing spaces, accented letters and '?'.

    An accented letter is dropped whether it is one composed character or a base letter
    followed by combining marks, and '?' (a lost accented letter) is dropped too, so
    spellings that differ only there share a key.
    """
    trimmed = F.rtrim(name)
    no_decomposed = F.regexp_replace(trimmed, r".\p{M}+", "")
    no_accented = F.regexp_replace(no_decomposed, r"[^\x00-\x7F]", "")
    return F.regexp_replace(no_accented, r"\?", "")


def without_stray_capital(name: Column) -> Column:
    """The name without a capital letter stuck to the end of a lower-case word."""
    return F.regexp_replace(name, r"([a-z])[A-Z]$", "$1")


def match_candidates(
    roster: DataFrame, events: DataFrame, roster_key: str = "player", event_key: str = "player_name"
) -> DataFrame:
    """Event names that a roster name equals only loosely, for names that match nothing exactly.

    Two equi-joins on derived keys (no pairing of every name with every other):
    ``accents`` matches on :func:`loose_name_key`, ``stray_capital`` also drops a
    trailing capital from the roster name. n_rows counts the event rows under the
    candidate spelling.
    """
    unmatched = unmatched_members(roster, events, roster_key, event_key).select(roster_key)
    names = events.where(F.col(event_key).isNotNull()).groupBy(event_key).agg(F.count(F.lit(1)).alias("n_rows"))
    keyed_names = names.withColumn("__key", loose_name_key(F.col(event_key)))
    rules = {
        "accents": loose_name_key(F.col(roster_key)),
        "stray_capital": loose_name_key(without_stray_capital(F.col(roster_key))),
    }
    out = None
    for rule, key in rules.items():
        part = (
            unmatched.withColumn("__key", key)
            .join(keyed_names, "__key", "inner")
            .select(roster_key, F.col(event_key).alias("candidate"), "n_rows", F.lit(rule).alias("rule"))
        )
        out = part if out is None else out.unionByName(part)
    return out.groupBy(roster_key, "candidate", "n_rows").agg(F.min("rule").alias("rule"))
