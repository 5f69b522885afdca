"""Near duplicates by MinHash, banding, verification on full shingle sets, and components.

Texts with equal shingle sets are one class, and only one row of each class goes on. Classes that
agree in a band of signature values share a bucket. Buckets never give all their pairs: every member
is compared with one pivot, the member that shares most buckets with others. Usually that joins a
family of near copies at once.

What is left are strays, members outside their pivot's component. The pivot and the shingles that
many of its members have besides make the family's core; strays are compared with the member
closest to it too. After that, a stray can be similar to another member in two ways only: they share
a shingle outside the core, or both have enough of the core for their sizes. Both are found by joins
on equal values, so no link is lost, and a family of many loosely similar texts does not give all
its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.words import batches_of, mix, shingle_hashes, split_words, text_slices, word_hashes
from cohortlens.session import broadcast_if_small, cut_lineage

# A shingle that the pivot lacks belongs to the core if more members than this have it.
CORE_MEMBERS = 8
# Pairs of full sets that a task takes in at a time.
PAIRS_AT_ONCE = 500


@dataclass(frozen=True)
class Similarity:
    """What counts as a near duplicate, and how candidates are found.

    With 28 bands of 4 values, a pair with similarity 0.85 misses all buckets once in a billion
    times, and one with 0.8 once in two million.
    """

    words: int = 5
    percent: int = 80
    bands: int = 28
    band_rows: int = 4

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows


def distinct_shingles(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text, A-Z in lower case."""
    codes, counts, vocabulary = split_words(texts)
    shingles, n = shingle_hashes(word_hashes(vocabulary)[codes], counts, words)
    return [np.unique(s) for s in np.split(shingles, np.cumsum(n)[:-1])]


def signatures(sets: list[np.ndarray], hashes: int) -> np.ndarray:
    """For each set, the minima of ``hashes`` universal hash functions (multiply, add, take the top)."""
    draw = np.random.default_rng(1)
    factors = draw.integers(0, 1 << 63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = draw.integers(0, 1 << 63, hashes, dtype=np.uint64)
    full = [i for i, s in enumerate(sets) if len(s)]
    out = np.zeros((len(sets), hashes), np.uint32)
    if full:
        values = np.concatenate([sets[i] for i in full])
        starts = np.cumsum([0] + [len(sets[i]) for i in full[:-1]])
        for k in range(hashes):
            out[full, k] = np.minimum.reduceat(((values * factors[k] + offsets[k]) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def sign_documents(docs: DataFrame, like: Similarity) -> DataFrame:
    """Each row's shingle count, digest of its shingle set and MinHash signature."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = distinct_shingles(part.column("text"), like.words)
            signed = signatures(sets, like.hashes)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([s.tobytes() for s in signed], pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest", "signature"],
            )

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, digest binary, signature binary")


def bucket_members(classes: DataFrame, like: Similarity) -> DataFrame:
    """One row for each band of each class: the bucket that its signature falls into."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32)
            rows = signed.reshape(-1, like.bands, like.band_rows).astype(np.uint64)
            key = np.tile(np.arange(1, like.bands + 1, dtype=np.uint64), (len(rows), 1))
            for k in range(like.band_rows):
                key = mix(key ^ rows[:, :, k]) + np.uint64(k)
            ids = np.repeat(batch.column("doc_id").to_numpy(), like.bands)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(key.ravel().astype(np.int64))], ["id", "bucket"])

    return classes.select("doc_id", "signature").mapInArrow(run, "id bigint, bucket bigint")


def with_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Pairs (a, b) with the values x of a and y of b, from a table of ``id`` and ``value``."""
    for end, name in (("a", "x"), ("b", "y")):
        pairs = pairs.join(values.select(F.col("id").alias(end), F.col("value").alias(name)), end)
    return pairs.select("a", "b", "x", "y")


def likely_pairs(pairs: DataFrame, classes: DataFrame, like: Similarity) -> DataFrame:
    """Pairs without those whose signatures agree in far fewer values than a similar pair's would."""
    least = int(like.hashes * (like.percent / 100 - 0.2))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, like.hashes) for c in ("x", "y"))
            yield batch.select(["a", "b"]).filter(pa.array((x == y).sum(1) >= least))

    signed = classes.select(F.col("doc_id").alias("id"), F.col("signature").alias("value"))
    return cut_lineage(with_values(pairs, signed).mapInArrow(run, "a bigint, b bigint"), "likely")


def shingle_sets(docs: DataFrame, ids: DataFrame, like: Similarity) -> DataFrame:
    """The full shingle sets of some documents, as ``id`` and ``value``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = pa.array([s.tobytes() for s in distinct_shingles(part.column("text"), like.words)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], ["id", "value"])

    wanted = docs.join(broadcast_if_small(ids.select(F.col("id").alias("doc_id"))), "doc_id", "left_semi")
    return cut_lineage(wanted.mapInArrow(run, "id bigint, value binary"), "sets")


def compare_sets(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """For each pair: set size of b, shingles in common, those of b that a lacks, and whether it is a link."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, common, extra, linked = [], [], [], []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                extra.append(np.setdiff1d(y, x, assume_unique=True).astype(np.int64))
                size.append(len(y))
                common.append(len(y) - len(extra[-1]))
                linked.append(100 * common[-1] >= like.percent * (len(x) + len(y) - common[-1]))
            columns = [pa.array(size, pa.int64()), pa.array(common, pa.int64()), pa.array(extra, pa.list_(pa.int64())), pa.array(linked, pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *columns], ["a", "b", "size", "common", "extra", "linked"])

    schema = "a bigint, b bigint, size bigint, common bigint, extra array<bigint>, linked boolean"
    with batches_of(pairs.sparkSession, PAIRS_AT_ONCE):
        return cut_lineage(with_values(pairs, sets).mapInArrow(run, schema), "compared")


def loose_families(compared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members of pivots that some member is not linked to, and their shingles outside the core.

    Members have ``pivot``, ``id``, ``size``, ``core`` (how many shingles of the core they have) and
    ``linked``; the second table has a row of ``pivot``, ``id`` and ``shingle`` for each rare shingle.
    """
    pivots = cut_lineage(compared.filter("not linked").select("a").distinct(), "pivots")
    loose = compared.join(broadcast_if_small(pivots), "a", "left_semi")
    loose = loose.select(F.col("a").alias("pivot"), F.col("b").alias("id"), "size", "common", "linked", "extra")
    extra = loose.select("pivot", "id", F.explode("extra").alias("shingle"))
    often = extra.groupBy("pivot", "shingle").count().filter(F.col("count") > CORE_MEMBERS)
    extra = cut_lineage(extra.join(often, ["pivot", "shingle"], "left").withColumn("often", F.col("count").isNotNull()).drop("count"), "extra")
    added = extra.filter("often").groupBy("pivot", "id").agg(F.count("*").alias("added"))
    members = loose.join(added, ["pivot", "id"], "left").select(
        "pivot", "id", "size", (F.col("common") + F.coalesce("added", F.lit(0))).alias("core"), "linked"
    )
    return cut_lineage(members, "members"), extra.filter("not often").select("pivot", "id", "shingle")


def closest_pairs(members: DataFrame) -> DataFrame:
    """Pairs of each family's member closest to its core and those that are not linked to the pivot."""
    closest = members.groupBy("pivot").agg(F.max(F.struct((2 * F.col("core") - F.col("size")).alias("rank"), "id"))["id"].alias("a"))
    return members.filter("not linked").join(closest, "pivot").filter("a <> id").select("a", F.col("id").alias("b")).distinct()


def stray_pairs(members: DataFrame, rare: DataFrame, found: DataFrame, like: Similarity) -> DataFrame:
    """Pairs that can still be similar, of members of one family in different components."""
    label = lambda end: found.select(F.col("node").alias(end), F.col("component").alias(f"{end}_part"))
    part, main = F.coalesce("id_part", "id"), F.coalesce("pivot_part", "pivot")
    placed = members.join(label("pivot"), "pivot", "left").join(label("id"), "id", "left").select(
        "pivot", "id", part.alias("part"), "size", (part != main).alias("stray"),
        # Two texts that share only core shingles are similar only if their sizes add up to this at most.
        F.floor(F.col("core") * (100 + like.percent) / like.percent).alias("room"),
    )
    placed = cut_lineage(placed, "placed")
    strays, named = placed.filter("stray"), {"id": "other", "part": "other_part", "size": "other_size", "room": "other_room"}
    others = placed.drop("stray").withColumnsRenamed(named)
    apart = F.col("part") != F.col("other_part")
    pair = [F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")]
    by_shingle = strays.join(rare, ["pivot", "id"]).select("pivot", "shingle", "id", "part").join(
        others.join(rare.withColumnRenamed("id", "other"), ["pivot", "other"]).select("pivot", "shingle", "other", "other_part"), ["pivot", "shingle"]
    )
    least, most = F.ceil(F.col("size") * like.percent / 100), F.col("room") - F.col("size")
    sizes = strays.filter(most >= least).withColumn("other_size", F.explode(F.sequence(least, most)))
    by_size = sizes.join(others, ["pivot", "other_size"]).filter(F.col("size") + F.col("other_size") <= F.col("other_room"))
    return by_shingle.filter(apart).select(pair).union(by_size.filter(apart).select(pair)).distinct()


def find_near_copies(docs: DataFrame, like: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group rows whose texts are linked by high similarity of their shingle sets.

    A text's words are split at ASCII white space, A-Z in lower case; its set is its distinct runs
    of ``like.words`` words, or its whole word sequence if that is shorter. Two texts are linked if
    the Jaccard similarity of their sets reaches ``like.percent``. Returns for every row its id,
    ``n_shingles``, ``component_id`` (the smallest id that links lead to, itself included) and
    ``kept`` (whether the row is that one). Null and empty texts are linked with nothing. A repeated row
    gets what one such row would get. A row without an id can join the group of a row with the same
    set only, and is kept if there is none. Different texts must have different ids; other columns
    are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = cut_lineage(sign_documents(docs, like), "signatures")
    same = signed.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    classes = cut_lineage(
        signed.join(same.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "signature"), "classes"
    )
    members = bucket_members(classes, like)
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = cut_lineage(members.join(shared, "bucket"), "buckets")
    popular = members.groupBy("id").agg(F.sum("n").alias("mates"))
    ranked = members.join(popular, "id").select("bucket", "id", F.struct("mates", F.bitwise_not("id").alias("order")).alias("rank"))
    pivots = ranked.groupBy("bucket").agg(F.bitwise_not(F.max("rank")["order"]).alias("pivot"))
    members = cut_lineage(members.join(pivots, "bucket").select("bucket", "id", "pivot"), "buckets")
    pairs = members.filter("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    sets = shingle_sets(docs, members.select("id").distinct(), like)
    compared = compare_sets(pairs, sets, like)
    members, rare = loose_families(compared)
    links = compared.filter("linked").select("a", "b")
    links = links.union(compare_sets(closest_pairs(members), sets, like).filter("linked").select("a", "b"))
    found = connected_components(links)
    rest = likely_pairs(stray_pairs(members, rare, found, like), classes, like)
    more = compare_sets(rest, sets, like).filter("linked").select("a", "b")
    if not more.isEmpty():
        found = connected_components(links.union(more))

    component = same.join(found.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "digest", F.coalesce("component", "class_id").alias("component_id")
    )
    joined = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
    component_id = F.coalesce("component_id", "doc_id")
    return joined.join(component, "digest", "left").select(
        F.col("doc_id").alias(doc_id), "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )
