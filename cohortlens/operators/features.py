"""Categorical feature encoding: level vocabularies, slot names and indicator vectors.

Levels of each column are numbered by frequency (most rows first, equal counts by
ascending string in code point order). A column with k levels gets k-1 indicator
slots; its last level is the all-zero baseline. Slots are laid out column by column.

The vocabulary is learned with one distributed aggregation and is the only thing that
reaches the driver. Applying it is pure column expressions
(literal map lookups and a ``transform`` over the slot range), so indexing, encoding
and scoring stay inside whole-stage code generation with no Python on the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURE_COLUMNS = ("action_type", "zone_name", "zone_range")
# Widest slot layout encoded as one expression per slot.
INLINE_SLOTS = 256

VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType(), False),
        T.StructField("level_index", T.IntegerType(), False),
        T.StructField("level", T.StringType(), False),
        T.StructField("n_rows", T.LongType(), False),
    ]
)
SLOT_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.IntegerType(), False),
        T.StructField("column", T.StringType(), False),
        T.StructField("level", T.StringType(), False),
        T.StructField("feature", T.StringType(), False),
    ]
)


def feature_rows(df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Rows whose feature columns are all non-null (predicates the Parquet scan receives)."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).isNotNull()
    return df.where(condition)


def level_counts(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, weight: str | None = None
) -> DataFrame:
    """Rows (or summed ``weight``) per (column, level) in one pass over ``df``."""
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"), F.col(c).cast("string").alias("level"), w.alias("w")
                    )
                    for c in columns
                ]
            )
        )
    )
    return pairs.where(F.col("level").isNotNull()).groupBy("column", "level").agg(
        F.sum("w").alias("n_rows")
    )


def number_levels(counts: DataFrame) -> DataFrame:
    """Add ``level_index``: 0 for the most frequent level, ties by ascending level.

    ``counts`` is already aggregated to one row per level, so each window partition is
    one column's vocabulary.
    """
    w = Window.partitionBy("column").orderBy(F.col("n_rows").desc(), F.col("level").asc())
    return counts.withColumn("level_index", (F.row_number().over(w) - 1).cast("int"))


def cells(
    df: DataFrame,
    columns: Sequence[str] = FEATURE_COLUMNS,
    by: Sequence[str] = (),
    labels: Sequence[str] = (),
    weight: str = "n",
) -> DataFrame:
    """Collapse feature rows to one row per distinct (by, features, labels) with a count.

    Categorical features take few distinct combinations, so this table stays small
    however large ``df`` is: every fit, metric and report downstream of it reads
    kilobytes instead of the event table. Partial aggregation runs inside each task.
    """
    keys = [*by, *columns, *labels]
    return feature_rows(df, columns).groupBy(*keys).agg(F.count(F.lit(1)).alias(weight))


@dataclass(frozen=True)
class CategoryEncoder:
    """A fitted vocabulary for a list of categorical columns."""

    columns: tuple[str, ...]
    labels: tuple[tuple[str, ...], ...]
    counts: tuple[tuple[int, ...], ...]

    # ---- fitting -------------------------------------------------------------
    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] = FEATURE_COLUMNS,
        weight: str | None = None,
    ) -> "CategoryEncoder":
        """Learn the vocabulary over the feature rows of ``df``.

        ``weight`` names a row-count column when ``df`` is already collapsed by
        :func:`cells`. A column with one level, or none, gives no slot.
        """
        columns = tuple(columns)
        numbered = number_levels(level_counts(feature_rows(df, columns), columns, weight))
        rows = numbered.collect()
        by_column: dict[str, list] = {c: [] for c in columns}
        for r in rows:
            by_column[r["column"]].append((r["level_index"], r["level"], r["n_rows"]))
        labels, counts = [], []
        for c in columns:
            levels = sorted(by_column[c])
            labels.append(tuple(level for _, level, _ in levels))
            counts.append(tuple(int(n) for _, _, n in levels))
        return cls(columns, tuple(labels), tuple(counts))

    # ---- layout --------------------------------------------------------------
    @property
    def widths(self) -> tuple[int, ...]:
        """Slots per column: its level count minus the baseline."""
        return tuple(max(0, len(levels) - 1) for levels in self.labels)

    @property
    def offsets(self) -> tuple[int, ...]:
        out, acc = [], 0
        for w in self.widths:
            out.append(acc)
            acc += w
        return tuple(out)

    @property
    def n_slots(self) -> int:
        return sum(self.widths)

    def slot_list(self) -> list[tuple[int, str, str, str]]:
        """(slot, column, level, feature) for every slot, in slot order."""
        out = []
        for c, levels, offset in zip(self.columns, self.labels, self.offsets):
            for i, level in enumerate(levels[:-1]):
                out.append((offset + i, c, level, f"{c}_{level}"))
        return out

    @property
    def feature_names(self) -> list[str]:
        return [s[3] for s in self.slot_list()]

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """(column, level_index, level, n_rows) for every level."""
        rows = [
            (c, i, level, n)
            for c, levels, counts in zip(self.columns, self.labels, self.counts)
            for i, (level, n) in enumerate(zip(levels, counts))
        ]
        return spark.createDataFrame(rows, VOCABULARY_SCHEMA)

    def slots(self, spark: SparkSession) -> DataFrame:
        """(slot, column, level, feature) for every slot."""
        return spark.createDataFrame(self.slot_list(), SLOT_SCHEMA)

    # ---- expressions -------------------------------------------------------------
    def _level_map(self, position: int, values: Sequence) -> Column:
        pairs = []
        for level, value in zip(self.labels[position], values):
            pairs += [F.lit(level), F.lit(value)]
        return F.create_map(*pairs)

    def index_expr(self, column: str) -> Column:
        """Level number of ``column``'s value; null for a null or unseen value."""
        p = self.columns.index(column)
        return F.try_element_at(
            self._level_map(p, range(len(self.labels[p]))), F.col(column).cast("string")
        ).cast("int")

    def slot_expr(self, column: str) -> Column:
        """Slot set by ``column``'s value; null for the baseline, null or unseen values."""
        p = self.columns.index(column)
        idx = self.index_expr(column)
        return F.when(idx < F.lit(self.widths[p]), idx + F.lit(self.offsets[p]))

    def set_slots(self) -> Column:
        """The slots that a row sets to 1, as an array; at most one for each column."""
        return F.array_compact(F.array(*[self.slot_expr(c) for c in self.columns]))

    def index(self, df: DataFrame, suffix: str = "_index", handle_invalid: str = "error") -> DataFrame:
        """Add ``<column><suffix>`` level numbers.

        ``handle_invalid``: ``error`` fails on a null or unseen value, ``skip`` drops
        such rows, ``keep`` leaves their index null.
        """
        out = df.withColumns({c + suffix: self.index_expr(c) for c in self.columns})
        missing = F.lit(False)
        for c in self.columns:
            missing = missing | F.col(c + suffix).isNull()
        if handle_invalid == "skip":
            return out.where(~missing)
        if handle_invalid == "error":
            fail = F.raise_error(F.lit("feature value is null or not in the vocabulary"))
            return out.withColumns(
                {c + suffix: F.when(missing, fail.cast("int")).otherwise(F.col(c + suffix)) for c in self.columns}
            )
        if handle_invalid == "keep":
            return out
        raise ValueError(f"handle_invalid must be error, skip or keep, not {handle_invalid!r}")

    def encode_expr(self, scales: Sequence[float] | None = None) -> Column:
        """Indicator array in slot order; ``scales`` replaces each 1.0 by that slot's factor.

        Up to ``INLINE_SLOTS`` slots the array is one generated expression per slot, which
        whole-stage code generation compiles; wider layouts use a ``transform`` over the
        slot range, whose size does not grow with the slot count.
        """
        if not self.n_slots:
            return F.array().cast("array<double>")
        if self.n_slots <= INLINE_SLOTS:
            return self._encode_inline(scales)
        active = [self.slot_expr(c) for c in self.columns]
        scale_arr = F.array(*[F.lit(float(s)) for s in scales]) if scales is not None else None

        def element(i: Column) -> Column:
            hit = F.lit(False)
            for a in active:
                hit = hit | F.coalesce(i == a, F.lit(False))
            on = F.element_at(scale_arr, i + 1) if scale_arr is not None else F.lit(1.0)
            return F.when(hit, on).otherwise(F.lit(0.0))

        return F.transform(F.sequence(F.lit(0), F.lit(self.n_slots - 1)), element)

    def _encode_inline(self, scales: Sequence[float] | None) -> Column:
        elements = []
        for p, c in enumerate(self.columns):
            idx = self.index_expr(c)
            for i in range(self.widths[p]):
                on = float(scales[self.offsets[p] + i]) if scales is not None else 1.0
                elements.append(F.when(idx == F.lit(i), F.lit(on)).otherwise(F.lit(0.0)))
        return F.array(*elements)

    def encode(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Add the indicator array ``out`` (array<double>)."""
        return df.withColumn(out, self.encode_expr())

    def vector_expr(self, scales: Sequence[float] | None = None) -> Column:
        """The indicator array as an MLlib dense vector, with its size in ``ml_attr`` metadata
        so estimators need no extra pass to learn it."""
        return array_to_vector(self.encode_expr(scales)).alias(
            "features", metadata={"ml_attr": {"num_attrs": self.n_slots}}
        )

    def linear_expr(self, coefficients: Sequence[float], intercept: float = 0.0) -> Column:
        """``intercept + x . coefficients`` as a sum of per-level lookups.

        One-hot rows make the dot product a lookup per column, so scoring a row costs
        three map probes and never builds a vector.
        """
        total = F.lit(float(intercept))
        for p, c in enumerate(self.columns):
            offset, width = self.offsets[p], self.widths[p]
            weights = [float(coefficients[offset + i]) for i in range(width)]
            lookup = self._level_map(p, weights)
            total = total + F.coalesce(F.try_element_at(lookup, F.col(c).cast("string")), F.lit(0.0))
        return total

    # ---- MLlib interop -------------------------------------------------------------
    def to_pipeline_model(self, spark: SparkSession, output: str = "features"):
        """The same encoding as an MLlib ``PipelineModel``: indexers, one-hot, assembler.

        Each indexer carries this vocabulary's order and the one-hot encoders drop the
        last level, so the assembled vector equals :meth:`encode` slot by slot; null or
        unseen values raise an error. The encoders are fitted on the vocabulary itself
        (one row per level), never on the event table.
        """
        from pyspark.ml import PipelineModel
        from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler

        indexers = [
            StringIndexerModel.from_labels(list(levels), inputCol=c, outputCol=f"{c}_index", handleInvalid="error")
            for c, levels in zip(self.columns, self.labels)
        ]
        depth = max(len(levels) for levels in self.labels)
        vocabulary = spark.createDataFrame(
            [tuple(levels[min(i, len(levels) - 1)] for levels in self.labels) for i in range(depth)],
            ", ".join(f"`{c}` string" for c in self.columns),
        )
        for indexer in indexers:
            vocabulary = indexer.transform(vocabulary)
        # A column with one level has no slot, and MLlib's encoder refuses it.
        wide = [c for c, width in zip(self.columns, self.widths) if width]
        inputs, outputs = [f"{c}_index" for c in wide], [f"{c}_encoded" for c in wide]
        one_hot = [OneHotEncoder(inputCols=inputs, outputCols=outputs, dropLast=True).fit(vocabulary)] if wide else []
        assembler = VectorAssembler(inputCols=outputs, outputCol=output)
        return PipelineModel(stages=[*indexers, *one_hot, assembler])
