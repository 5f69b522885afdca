"""Reproducible splits and samples that do not depend on partitioning or row order.

Each row's side is a pure function of its key: a salted hash mapped to a bucket in
0..99. The same input therefore gives the same assignment on every run and every
cluster, rows with the same key land together, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.repeats import mark_repeated
from cohortlens.sources.tables import RECORD_KEY

SPLIT_SALT = "42"
FOLD_SALT = "folds-42"
SAMPLE_SALT = "sample-42"


def key_text(df: DataFrame, columns: Sequence[str]) -> Column:
    """A string key over ``columns``; timestamps enter as epoch microseconds, so the
    session time zone cannot change it, and nulls get their own marker."""
    types = dict(df.dtypes)
    parts = []
    for c in columns:
        col = F.unix_micros(F.col(c)) if types[c] == "timestamp" else F.col(c)
        parts.append(F.coalesce(col.cast("string"), F.lit("\\N")))
    return F.concat_ws("|", *parts)


def hash_bucket(key: Column, salt: str = SPLIT_SALT, buckets: int = 100) -> Column:
    """``first 32 bits of md5(salt ':' key) mod buckets``, the same in any engine with md5."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(buckets)).cast("int")


def split_flag(
    df: DataFrame,
    key: Sequence[str] = RECORD_KEY,
    train_share: float = 0.8,
    salt: str = SPLIT_SALT,
    out: str = "is_training",
) -> DataFrame:
    """Add boolean ``out``: true for about ``train_share`` of keys."""
    cut = int(round(train_share * 100))
    return df.withColumn(out, hash_bucket(key_text(df, key), salt) < F.lit(cut))


def train_test_split(
    df: DataFrame, key: Sequence[str] = RECORD_KEY, train_share: float = 0.8, salt: str = SPLIT_SALT
) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) frames from one hash flag."""
    flagged = split_flag(df, key, train_share, salt, "__train")
    return (
        flagged.where(F.col("__train")).drop("__train"),
        flagged.where(~F.col("__train")).drop("__train"),
    )


def fold_column(
    df: DataFrame, key: Sequence[str] = RECORD_KEY, folds: int = 5, salt: str = FOLD_SALT, out: str = "fold"
) -> DataFrame:
    """Add ``out`` in 0..folds-1 from a hash with its own salt, independent of the split."""
    return df.withColumn(out, hash_bucket(key_text(df, key), salt, folds))


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    fraction: float = 0.1,
    salt: str = SAMPLE_SALT,
    chunk: int = 1_000_000,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """A deterministic per-row sample of about ``fraction`` of each stratum.

    Rows that are equal in ``key`` (by default in all columns) are copies, so rows are first collapsed to records with
    their multiplicity m (partial aggregation merges copies inside each task). The other
    columns travel as values and stay exactly as they are. Rows without copies that the sample
    leaves out are dropped where they are read.
    Each distinct row keeps floor(m * fraction + u) copies, u a hash-derived uniform
    in [0, 1): the expected count is exact and the result is the same on every run.
    A row with very many copies is re-expanded in chunks of at most ``chunk`` copies
    spread over the cluster, so a hot group never lands on one task. Strata columns
    must be columns of ``df``; every stratum is sampled at the same rate.
    """
    columns = df.columns
    for s in strata:
        if s not in columns:
            raise ValueError(f"stratum column {s!r} not in frame")
    key = key or columns
    u = F.conv(F.substring(F.md5(F.concat(F.lit(f"{salt}:"), key_text(df, key))), 1, 12), 16, 10).cast(
        "double"
    ) / F.lit(float(16**12))
    kept = lambda m: F.floor(m * F.lit(fraction) + u).cast("long")
    candidates = mark_repeated(df, key, "__copied").where(F.col("__copied") | (kept(F.lit(1)) > 0))
    distinct = candidates.groupBy(*key).agg(F.any_value(F.struct(*columns)).alias("__row"), F.count(F.lit(1)).alias("__m"))
    with_keep = distinct.withColumn("__keep", kept(F.col("__m"))).where(F.col("__keep") > 0)
    n_chunks = F.ceil(F.col("__keep") / F.lit(chunk)).cast("int")
    chunks = with_keep.withColumn("__chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
    copies = F.least(F.lit(chunk).cast("long"), F.col("__keep") - F.col("__chunk") * F.lit(chunk)).cast("int")
    expanded = chunks.withColumn("__copy", F.explode(F.array_repeat(F.lit(True), copies)))
    return expanded.select("__row.*")
