"""Tell rows whose key is theirs alone from rows that may share it, without moving the rows.

Most records of a large table come once. Only a hash of each key is shuffled to find the others,
so whole rows are grouped, sorted and sent only where there is something to group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits that hashes of repeated keys are marked in, and how many of them one row holds. All rows take 32 MB.
BITS, BITS_A_ROW = 1 << 28, 1 << 15


def mark_repeated(df: DataFrame, key: Sequence[str], out: str = "may_repeat") -> DataFrame:
    """Add boolean ``out``, which is true for every row whose ``key`` another row has too.

    It is also true for a few rows whose key only shares its bit with a repeated one. Null keys are equal.
    """
    bit = lambda h: F.pmod(h, F.lit(BITS))
    place = lambda h: (bit(h) % BITS_A_ROW).cast("int")
    row = lambda h: F.floor(bit(h) / BITS_A_ROW).cast("int").alias("__bits_row")
    repeated = df.groupBy(F.xxhash64(*key).alias("h")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Hashes are moved, not bitmaps: every task would make nearly all rows of bits, each for a few hashes.
    placed = repeated.select(row(F.col("h")), place(F.col("h")).cast("long").alias("place")).repartition("__bits_row")
    bits = placed.groupBy("__bits_row").agg(F.bitmap_construct_agg("place").alias("__bits"))

    own = df.withColumn("__hash", F.xxhash64(*key)).withColumn("__bits_row", row(F.col("__hash")))
    at = place(F.col("__hash"))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1, F.lit(False))
    return own.join(F.broadcast(bits), "__bits_row", "left").select(*[F.col(f"`{c}`") for c in df.columns], marked.alias(out))
