"""Categorical levels as tables, for columns with any number of levels.

:class:`cohortlens.operators.features.CategoryEncoder` keeps its vocabulary on the driver and in the
plan, which suits some hundred levels. Here the vocabulary stays a table. It is numbered across all
tasks and joined to the rows: frequent levels, which most rows have, are broadcast up to a fixed
number, and rows with a rarer level are shuffled, where no level is frequent. Rows get the few slots
that they set instead of an array of all.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.features import FEATURE_COLUMNS, feature_rows, level_counts
from cohortlens.operators.moments import add_up, fit_groups, pair_sums
from cohortlens.operators.ranking import number_rows
from cohortlens.session import BROADCAST_MAX_ROWS, broadcast_if_small, cut_lineage


def number_levels(counts: DataFrame, name: str) -> tuple[DataFrame, dict[str, int]]:
    """Add ``level_index`` to counted levels, by falling ``n_rows`` and then by level; and levels per column."""
    order = counts.withColumn("order", -F.col("n_rows"))
    placed = cut_lineage(number_rows(order, ["column", "order", "level"], name), name)
    spans = placed.groupBy("column").agg(F.min("at").alias("start"), F.count("*").alias("n")).collect()
    index = F.col("at") - of_column({r["column"]: r.start for r in spans})
    return placed.withColumn("level_index", index.cast("int")).drop("at", "order"), {r["column"]: r.n for r in spans}


def of_column(values: dict[str, int]) -> Column:
    """The value for the column that a level belongs to, 0 for others."""
    return F.coalesce(*[F.when(F.col("column") == c, v) for c, v in values.items()], F.lit(0))


def look_up(rows: DataFrame, numbered: DataFrame, column: str, out: str, frequent: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add ``out``, the number of the level that ``column`` has; null for null and unknown values.

    ``numbered`` has each ``level`` of the column once, with its ``level_index``. Levels numbered below
    ``frequent`` are broadcast.
    """
    # Names of the joined columns must not meet those of the rows.
    level, number = f"{column} level", f"{column} number"
    numbered = numbered.select(F.col("level").alias(level), F.col("level_index").alias(number))
    key = F.col(f"`{column}`").cast("string") == F.col(f"`{level}`")
    kept = [F.col(f"`{c}`") for c in rows.columns if c != out]
    found = rows.join(F.broadcast(numbered.where(F.col(f"`{number}`") < frequent)), key, "left")
    done = found.select(*kept, F.col(f"`{number}`").alias(out))
    others = numbered.where(F.col(f"`{number}`") >= frequent)
    if others.isEmpty():
        return done
    settled = F.col(f"`{number}`").isNotNull() | F.col(f"`{column}`").isNull()
    rare = found.where(~settled).select(*[F.col(f"`{c}`") for c in rows.columns]).join(others, key, "left")
    return found.where(settled).select(*kept, F.col(f"`{number}`").alias(out)).union(rare.select(*kept, F.col(f"`{number}`").alias(out)))


@dataclass(frozen=True)
class LevelTable:
    """Numbered levels of some columns: ``column``, ``level_index``, ``level``, ``n_rows``.

    Numbers and slots are those of ``CategoryEncoder``: the most frequent level is 0, equally frequent
    ones are in ascending order, and the last level of a column has no slot.
    """

    columns: tuple[str, ...]
    levels: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, weight: str | None = None) -> LevelTable:
        """Count and number the levels over all rows that have a value in every column."""
        levels, sizes = number_levels(level_counts(feature_rows(rows, columns), columns, weight), "levels")
        return cls(tuple(columns), levels.select("column", "level_index", "level", "n_rows"), {c: sizes.get(c, 0) for c in columns})

    @property
    def offsets(self) -> dict[str, int]:
        """The first slot of each column."""
        found, total = {}, 0
        for c in self.columns:
            found[c] = total
            total += max(0, self.sizes[c] - 1)
        return found

    @property
    def n_slots(self) -> int:
        return sum(max(0, n - 1) for n in self.sizes.values())

    def slots(self) -> DataFrame:
        """(slot, column, level, feature) for every slot."""
        named = self.levels.where(F.col("level_index") < of_column(self.sizes) - 1)
        slot = (F.col("level_index") + of_column(self.offsets)).cast("int")
        return named.select(slot.alias("slot"), "column", "level", F.concat_ws("_", "column", "level").alias("feature"))

    def index(self, rows: DataFrame, suffix: str = "_index", frequent: int = BROADCAST_MAX_ROWS) -> DataFrame:
        """Add each column's level number as ``<column><suffix>``; null for null and unknown values."""
        for c in self.columns:
            rows = look_up(rows, self.levels.where(F.col("column") == c), c, c + suffix, frequent)
        return rows

    def encode(self, rows: DataFrame, out: str = "slots", frequent: int = BROADCAST_MAX_ROWS) -> DataFrame:
        """Add the slots that each row sets, in ascending order, as an array of int."""
        indexed = self.index(rows, " place", frequent)
        place = lambda c: F.col(f"`{c} place`")
        found = [F.when(place(c) < self.sizes[c] - 1, place(c) + self.offsets[c]) for c in self.columns]
        return indexed.withColumn(out, F.array_compact(F.array(*found))).drop(*[f"{c} place" for c in self.columns])


def dense(slots: Column, n_slots: int) -> Column:
    """An array of ``n_slots`` numbers, 1.0 at the given slots and 0.0 elsewhere; for few slots only."""
    return F.transform(F.sequence(F.lit(1), F.lit(n_slots)), lambda i: F.array_contains(slots, i - 1).cast("double")) if n_slots else F.array().cast("array<double>")


def extend_levels(known: DataFrame | None, rows: DataFrame, season: int, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """The levels that a season's rows add to a dictionary: ``column``, ``level``, ``level_index``, ``first_season``.

    They are numbered on from the known ones, which never change, in the order of ``LevelTable``. The
    dictionary after a season is what it and all earlier seasons added.
    """
    counts = level_counts(feature_rows(rows, columns), columns)
    sizes = {}
    if known is not None:
        counts = counts.join(known.select("column", "level"), ["column", "level"], "left_anti")
        sizes = {r["column"]: r["count"] for r in known.groupBy("column").count().collect()}
    levels, _ = number_levels(counts, "new_levels")
    return levels.select("column", "level", (F.col("level_index") + of_column(sizes)).cast("int").alias("level_index"), F.lit(season).alias("first_season"))


def lasting_slots(rows: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``slots``, which stay the same when the dictionary grows: every level has its own."""
    for i, c in enumerate(columns):
        rows = look_up(rows, dictionary.where(F.col("column") == c), c, f"{c} slot")
        rows = rows.withColumn(f"{c} slot", F.col(f"`{c} slot`") * len(columns) + i)
    return rows.withColumn("slots", F.array_compact(F.array(*[F.col(f"`{c} slot`") for c in columns]))).drop(*[f"{c} slot" for c in columns])


def fit_points(rows: DataFrame, dictionary: DataFrame, label: Column, columns: Sequence[str] = FEATURE_COLUMNS, reg: float = 0.1) -> DataFrame:
    """A ridge model on a dictionary's slots, as a table of ``slot`` and ``coefficient``; slot -1 has the intercept."""
    encoded = lasting_slots(feature_rows(rows, columns).withColumn("slot label", label), dictionary, columns)
    cells = encoded.groupBy("slots", "slot label").agg(F.count("*").alias("n"))
    fit = fit_groups(add_up(pair_sums(cells, [], F.col("slots"), F.col("`slot label`"), F.col("n")), []), reg).select("fit.*")
    coefficients = fit.select(F.inline(F.arrays_zip("slots", "coefficients")).alias("slot", "coefficient"))
    return cut_lineage(coefficients.union(fit.select(F.lit(-1), "intercept")), "points_model")


def score_points(rows: DataFrame, dictionary: DataFrame, model: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Add ``expected_points`` by a saved model; levels that it has not seen count as none."""
    named = dictionary.withColumn("slot", F.col("level_index") * len(columns) + of_column({c: i for i, c in enumerate(columns)}))
    weights = named.join(model, "slot").select("column", "level", "coefficient")
    total = F.lit(float(model.where("slot = -1").first().coefficient))
    for c in columns:
        own = weights.where(F.col("column") == c).select(F.col("level").alias(f"{c} level"), F.col("coefficient").alias(f"{c} weight"))
        rows = rows.join(broadcast_if_small(own), F.col(f"`{c}`").cast("string") == F.col(f"`{c} level`"), "left").drop(f"{c} level")
        total = total + F.coalesce(F.col(f"`{c} weight`"), F.lit(0.0))
    return rows.withColumn("expected_points", total).drop(*[f"{c} weight" for c in columns])
