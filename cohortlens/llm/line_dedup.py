"""Passages of whole lines that repeat, found by winnowing over line hashes.

A unit is the shortest run of lines, from a given line on, with at least ``unit_words`` words. Of
all units within every stretch of ``sure_words`` words, the one with the smallest hash is a
fingerprint, so two copies of a passage that long always share one. Each fingerprint is joined with
its first position in the corpus, never with all others; the match is extended line by line in both
directions, and the later run goes.

The first position of a fingerprint may have other neighbours than a later one has. So where a
fingerprint repeats, the stretches around it are compared as wholes too: each is joined with its own
first position, and all later copies go.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import text_slices
from cohortlens.session import cut_lineage

FINGERPRINT = (
    "doc_id bigint, first int, last int, unit bigint, before array<bigint>, after array<bigint>, "
    "stretch array<bigint>, stretch_first array<int>, stretch_last array<int>"
)


def fingerprints(text: str, unit_words: int, sure_words: int) -> Iterator[tuple]:
    """First and last line, hash, neighbouring lines and stretches of each fingerprint of a text.

    The neighbours are the hashes of the lines before (nearest first) and after it, each side as far
    as ``sure_words`` words reach; beyond, the next fingerprint takes over. The stretches, given by hash,
    first and last line, are the shortest runs of ``sure_words`` words from a line on or up to a line.
    Together they cover all words of any longer run. Each is listed with one fingerprint within it.
    """
    lines = [line.strip() for line in text.split("\n")]
    hashes = [xxhash.xxh3_64_intdigest(line) - (1 << 63) for line in lines]
    below = [0, *accumulate(len(line.split()) for line in lines)]
    units = []
    for i in range(len(lines)):
        end = bisect_left(below, below[i] + unit_words)
        if end > len(lines):
            break
        if lines[i]:
            units.append((xxhash.xxh3_64_intdigest(repr(hashes[i:end])) - (1 << 63), i, end))
    stretches, lo, best = {}, 0, []
    hi = 0
    for lo, (_, i, _) in enumerate(units):
        stretch = bisect_left(below, below[i] + sure_words)
        if stretch > len(lines):
            break
        while hi < len(units) and units[hi][2] <= stretch:
            while best and units[best[-1]][0] > units[hi][0]:
                best.pop()
            best.append(hi)
            hi += 1
        while best[0] < lo:
            best.pop(0)
        stretches[i] = (best[0], {stretch})
    for end in range(1, len(below)):
        if lines[end - 1] and below[end] >= sure_words:
            stretches[bisect_right(below, below[end] - sure_words) - 1][1].add(end)
    packed, chosen = array("q", hashes).tobytes(), {}
    for i, (k, ends) in stretches.items():
        chosen.setdefault(k, []).extend((xxhash.xxh3_64_intdigest(packed[8 * i : 8 * end]) - (1 << 63), i, end - 1) for end in ends)
    for k in sorted(chosen):
        unit, i, end = units[k]
        reach_before = max(0, bisect_left(below, below[i] - sure_words))
        reach_after = min(len(lines), bisect_left(below, below[end] + sure_words))
        yield i, end - 1, unit, hashes[reach_before:i][::-1], hashes[end:reach_after], *map(list, zip(*chosen[k], strict=True))


def common_start(a: Column, b: Column) -> Column:
    """How many elements two arrays have in common before they first differ."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differ == 0, F.size(a)).otherwise(differ - 1).cast("int")


def first_places(places: DataFrame, key: str, *fields: str) -> DataFrame:
    """The first place (``source``) of every key that has several.

    Written as a table, so that a join with it can split a key that holds much of the corpus.
    """
    firsts = places.groupBy(key).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", *fields)).alias("source"))
    return cut_lineage(firsts.filter("n > 1").drop("n"), "firsts")


def repeated_runs(docs: DataFrame, unit_words: int = 25, sure_words: int = 50) -> DataFrame:
    """Runs of lines (``doc_id``, ``first``, ``last``) that an earlier place in the corpus has too."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "first", "last", "unit", "before", "after", "stretch", "stretch_first", "stretch_last"]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, *[pa.list_(pa.int32())] * 2]
        for part in text_slices(batches):
            rows = [
                (i, *found)
                for i, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True)
                for found in fingerprints(text or "", unit_words, sure_words)
            ]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    marks = cut_lineage(docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(run, FINGERPRINT), "fingerprints")
    later = (F.col("doc_id") != F.col("source.doc_id")) | (F.col("first") != F.col("source.first"))
    repeated = marks.join(first_places(marks, "unit", "before", "after"), "unit").select(
        "doc_id",
        later.alias("later"),
        (F.col("first") - common_start(F.col("before"), F.col("source.before"))).alias("first"),
        (F.col("last") + common_start(F.col("after"), F.col("source.after"))).alias("last"),
        F.arrays_zip("stretch", "stretch_first", "stretch_last").alias("stretches"),
    )
    repeated = cut_lineage(repeated, "repeated")
    stretches = repeated.select("doc_id", F.inline("stretches").alias("stretch", "first", "last"))
    copies = stretches.join(first_places(stretches, "stretch"), "stretch").filter(later)
    return repeated.filter("later").select("doc_id", "first", "last").union(copies.select("doc_id", "first", "last"))


def remove_repeated_runs(docs: DataFrame, unit_words: int = 25, sure_words: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Delete runs of lines that repeat an earlier run, by document id and then by line.

    Every repeated run of at least ``sure_words`` words is found, none with fewer than
    ``unit_words``; blank lines at its ends may stay. Lines are equal if they are but for white space
    at their ends. The first copy of a line always stays. Returns all rows and columns, with the text
    shortened, and ``removed_lines``, the number of lines deleted, in place of any column of that name.
    Null texts stay null; a text may become empty. A repeated row loses what one such row would lose.
    Rows without an id stay as they are and are no copy's first place. Different texts must have
    different ids.
    """
    rows = docs.drop("removed_lines")
    runs = repeated_runs(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), unit_words, sure_words)
    gone = runs.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("runs"))

    def new_lines(run: Column, i: Column) -> Column:
        """The lines of a run that the run before it does not have."""
        start = F.greatest(run["first"], F.get("runs", i - 1)["last"] + 1)
        return F.when(start <= run["last"], F.sequence(start, run["last"])).otherwise(F.array().cast("array<int>"))

    merged = gone.select("doc_id", F.array_distinct(F.flatten(F.transform("runs", new_lines))).alias("gone"))

    # Columns are taken from their own side of the join, whatever the names in ``docs``.
    whole, removed = rows[f"`{text}`"], merged["gone"]
    lines = F.split(whole, "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    short = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return rows.join(merged, rows[f"`{doc_id}`"] == merged["doc_id"], "left").select(
        *[F.when(removed.isNull(), whole).otherwise(short).alias(text) if c == text else rows[f"`{c}`"] for c in rows.columns],
        F.coalesce(F.size(removed), F.lit(0)).alias("removed_lines"),
    )
