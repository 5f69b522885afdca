"""Shared preparation for the study's queries: labelled and flagged shots, and cells.

The model queries all start from one distributed pass that labels and flags the
shots, assigns the hash split and folds, and collapses feature rows into cells
(one row per cohort, side, fold, feature levels and labels, with a count). The cells
are materialized once and every fit, metric and comparison reads them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.labels import with_labels
from cohortlens.operators.cohort import COHORT, flag_members
from cohortlens.operators.features import FEATURE_COLUMNS, CategoryEncoder, cells
from cohortlens.operators.sampling import fold_column, split_flag
from cohortlens.session import cut_lineage
from cohortlens.sources.tables import RECORD_KEY, read_roster, read_shots

LABELS = ("shot_outcome", "shot_value")
SPLIT = "is_training"
FOLD = "fold"


def labelled_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shot row with ``shot_outcome`` and ``shot_value``."""
    return with_labels(read_shots(spark, data_dir))


def flagged_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled shots with the any-year all-star flag."""
    return flag_members(labelled_shots(spark, data_dir), read_roster(spark, data_dir))


@dataclass(frozen=True)
class StudyCells:
    """Collapsed feature rows of the study with the encoder learned over all of them."""

    cells: DataFrame
    encoder: CategoryEncoder

    def select(self, training: bool | None = None, cohort: int | None = None) -> DataFrame:
        out = self.cells
        if training is not None:
            out = out.where(F.col(SPLIT) == F.lit(training))
        if cohort is not None:
            out = out.where(F.col(COHORT) == F.lit(cohort))
        return out


def study_cells_from(
    shots: DataFrame, key: Sequence[str] = RECORD_KEY, split: bool = True, folds: bool = False
) -> StudyCells:
    """Collapse labelled, flagged ``shots`` into materialized cells.

    ``split`` adds the hash training flag and ``folds`` the cross-validation fold to the
    cell key; fits over all rows need neither, which spares two hashes per row.
    """
    by = [COHORT]
    if split:
        shots = split_flag(shots, key=key, out=SPLIT)
        by.append(SPLIT)
    if folds:
        shots = fold_column(shots, key=key, out=FOLD)
        by.append(FOLD)
    collapsed = cells(shots, FEATURE_COLUMNS, by=by, labels=LABELS)
    collapsed = cut_lineage(collapsed, "study_cells")
    encoder = CategoryEncoder.fit(collapsed, FEATURE_COLUMNS, weight="n")
    return StudyCells(collapsed, encoder)


def study_cells(spark: SparkSession, data_dir: str, split: bool = False, folds: bool = False) -> StudyCells:
    """One pass over the delivered shots into materialized cells, then the shared encoder."""
    return study_cells_from(flagged_shots(spark, data_dir), split=split, folds=folds)
