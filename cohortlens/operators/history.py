"""Versions of keyed records with the periods in which they held, and totals as known at past times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import utc_date


def with_periods(df: DataFrame, key: Sequence[str], since: str = "loaded_at", until: str = "held_until") -> DataFrame:
    """Every version of each record once, with the time from which the next one held instead.

    ``until`` is null for current versions. Copies, which are equal in key and ``since``, are combined
    inside each task first.
    """
    versions = df.dropDuplicates([*key, since])
    return versions.withColumn(until, F.lead(since).over(Window.partitionBy(*key).orderBy(since)))


def next_month(time: str) -> Column:
    """The first month's start in UTC after a time; a time at a month's start gives the next one."""
    return F.add_months(F.trunc(utc_date(time), "month"), 1)


def totals_as_known(
    versions: DataFrame, by: Sequence[str], amounts: Sequence[str], since: str = "loaded_at", until: str = "held_until"
) -> DataFrame:
    """Records (``known``) and sums of ``amounts`` per group at 00:00 UTC of every month's first day, ``as_of``.

    A version adds its amounts at the first month's start after it came and takes them back at the first
    one after its successor came, so each version is read once, however long it held. Only the sums of
    these changes are added up over time. Months in which a group has no known record are left out.
    """
    last = versions.agg(F.max(next_month(since))).first()[0]
    change = lambda time, sign: F.struct(next_month(time).alias("as_of"), F.lit(sign).alias("sign"))
    changes = versions.filter(F.col(until).isNull() | (next_month(since) < next_month(until))).select(
        *by, F.lit(1).alias("known"), *amounts, F.inline(F.array(change(since, 1), change(until, -1)))
    )
    sums = ["known", *amounts]
    changes = changes.filter("as_of is not null").groupBy(*by, "as_of").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in sums])
    in_order = Window.partitionBy(*by).orderBy("as_of")
    held_to = F.coalesce(F.add_months(F.lead("as_of").over(in_order), -1), F.lit(last).cast("date"))
    totals = changes.select(*by, "as_of", held_to.alias("held_to"), *[F.sum(c).over(in_order).alias(c) for c in sums])
    months = F.explode(F.sequence("as_of", "held_to", F.expr("interval 1 month")))
    return totals.filter("known > 0").select(months.alias("as_of"), *by, *sums)
