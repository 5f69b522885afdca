"""Words of many texts as integer codes, a few megabytes of text at a time.

Tasks get texts as Arrow batches. Splitting, coding and counting words on whole slices of a
batch keeps the Python loop over distinct words only, and bounds a task's memory by the
slice size (or by the longest single text).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this block, tasks that are started get at most ``rows`` rows in an Arrow batch.

    For rows that hold large values: whole batches are in memory, in Spark and in Python.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text each; no row is split.

    After the last one, Arrow returns the memory that it has kept for more batches: the worker
    process waits for other tasks, and would hold it all that time.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // max_bytes
        cuts = np.flatnonzero(np.diff(part)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(lengths)], strict=True):
            if hi > lo:
                yield batch.slice(lo, hi - lo)
        del batch
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Split texts at ASCII white space.

    Returns the words' codes in text order, the number of words of each text and the distinct
    words that the codes stand for. ``lower`` maps A-Z to a-z first. A null counts as empty.
    """
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes, vocabulary = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    if "" in vocabulary:  # what an empty text splits into
        codes = codes[codes != vocabulary.index("")]
        counts[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
    return codes, counts, vocabulary


def word_hashes(vocabulary: list[str]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in vocabulary), np.uint64, len(vocabulary))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values: two multiply-and-shift steps, a bijection."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and how many each text has.

    A text with fewer words, but at least one, has its whole word sequence as its one shingle.
    """
    ends = np.cumsum(counts)
    starts = ends - counts
    factors = np.random.default_rng(size).integers(1 << 62, 1 << 63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    runs = max(0, len(hashes) - size + 1)
    rolled = np.zeros(runs, np.uint64)
    for k in range(size):
        rolled += hashes[k : k + runs] * factors[k]
    text_of = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    n = np.maximum(counts - size + 1, 0)
    first = np.cumsum(n) - n
    at = starts[text_of] + np.arange(len(text_of)) - first[text_of]
    inner = mix(rolled[at]) if len(at) else np.zeros(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if not len(short):
        return inner, n
    whole = np.array(
        [sum(int(h) * int(f) for h, f in zip(hashes[starts[i] : ends[i]], factors)) * 3 + int(counts[i]) & (1 << 64) - 1 for i in short],
        np.uint64,
    )
    return np.insert(inner, first[short], mix(whole)), n + ((counts > 0) & (counts < size))
