"""Benchmark items in training texts, by a BM25 index of the items with block-max pruning.

The items are indexed, and every passage of the training texts is a query. A passage's score for
an item cannot exceed the sum of its terms' largest weights, first over all items, then over each
block of items; only where such a sum reaches the threshold are postings read. They are read for many
passages at once, half a passage at a time; exact scores are made only where two halves reach the threshold.
Thresholds are set so low for each item that no passage which could pass the verification is lost.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import split_words, text_slices
from cohortlens.session import cut_lineage

# Items that one index holds; a larger benchmark gets several, used one after the other.
INDEX_ITEMS = 20_000
BLOCKS = 16
# Postings that are read at once, at most, unless half a passage alone has more.
POSTINGS = 1 << 21
K1, B = 1.2, 0.75
PUNCTUATION = "`´" + "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c).startswith("P"))


def plain(word: str) -> str:
    """A word without regard to case and without the punctuation at its ends; empty if it is nothing else."""
    word = word.casefold()
    return word if word.isalnum() else word.strip(PUNCTUATION)


def words_of(text: str) -> list[str]:
    """Plain words, split at ASCII white space, as in the training texts."""
    return [w for w in (plain(w.decode()) for w in text.encode().split()) if w]


def runs_of(words: list[str], size: int) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@dataclass
class Item:
    """A benchmark item: its last sentence is the answer, what stands before it the question."""

    item_id: int
    question: list[str]
    answer: list[str]

    @classmethod
    def parse(cls, item_id: int, text: str) -> Item:
        parts = re.fullmatch(r"(?s)(.*[.!?])\s+(\S.*?)\s*", text)
        return cls(item_id, words_of(parts[1] if parts else text), words_of(parts[2]) if parts else [])


@dataclass
class Totals:
    """What BM25 weights need to know of the whole benchmark."""

    items: int
    mean_words: float
    most_words: int


class ItemIndex:
    """BM25 weights of the items' terms, divided by each item's threshold, so a score of 1 is enough.

    ``items`` may be a part of the benchmark. ``totals`` and ``frequency``, the number of items that have
    a term, are those of the whole benchmark, so scores do not depend on how it is divided.
    """

    def __init__(self, items: list[Item], totals: Totals, frequency: dict[str, int], run_words: int, least: float):
        self.items, self.passage, self.run_words, self.least = items, totals.most_words, run_words, least
        self.terms = {t: k for k, t in enumerate(frequency)}
        entries = []
        for i, item in enumerate(items):
            bag = Counter(item.question + item.answer)
            weight = {
                t: np.log1p((totals.items - frequency[t] + 0.5) / (frequency[t] + 0.5))
                * n * (K1 + 1) / (n + K1 * (1 - B + B * bag.total() / totals.mean_words))
                for t, n in bag.items()
            }
            # Each missing word breaks at least one run of words, so few can miss.
            runs = runs_of(item.question, run_words)
            lost = sum(n / len(runs) >= least for n in range(len(runs)))
            can_miss = sorted((weight[t] for t in set(item.question)), reverse=True)[:lost]
            can_miss += sorted((weight[t] for t in set(item.answer)), reverse=True)[: len(set(item.answer)) // 2]
            # At least one whole run is there, if only the lightest.
            need = max(sum(weight.values()) - sum(can_miss), min(sum(weight[t] for t in set(run)) for run in runs))
            entries += [(self.terms[t], i, w / need * (1 + 1e-9)) for t, w in weight.items()]
        entries.sort()
        term, self.posted, self.weight = (np.array(c) for c in zip(*entries, strict=True))
        self.block = np.arange(len(items)) * BLOCKS // len(items)
        # Each term has one list of postings for every block of items.
        self.starts = np.searchsorted(term * BLOCKS + self.block[self.posted], np.arange(len(self.terms) * BLOCKS + 1))
        self.block_most = np.zeros((len(self.terms), BLOCKS))
        np.maximum.at(self.block_most, (term, self.block[self.posted]), self.weight)
        self.most = self.block_most.max(1)

    def postings(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all postings of some lists, and which of these lists each is from."""
        lengths = self.starts[lists + 1] - self.starts[lists]
        source = np.repeat(np.arange(len(lists)), lengths)
        return np.arange(len(source)) + (self.starts[lists] - np.cumsum(lengths) + lengths)[source], source

    def promising(self, term: np.ndarray, segment: np.ndarray, joins_next: np.ndarray, blocks_open: np.ndarray) -> np.ndarray:
        """Passages whose two segments' scores for one item add up to 1; terms in both segments count twice."""
        found = np.zeros(len(joins_next), bool)
        for b in np.flatnonzero(blocks_open.any(0)).tolist():
            first, end = np.searchsorted(self.block, (b, b + 1))
            near = blocks_open[:, b].copy()
            near[1:] |= blocks_open[:-1, b]
            kept = near[segment]
            of, lists = segment[kept], term[kept] * BLOCKS + b
            step = max(1, POSTINGS // int((end - first) * self.passage))
            for at in range(0, len(found), step):
                rows = slice(at, min(at + step, len(found)))
                # The last passage reaches into the segment after these.
                lo, hi = np.searchsorted(of, (at, rows.stop + 1))
                posting, source = self.postings(lists[lo:hi])
                cell = (of[lo:hi][source] - at) * (end - first) + self.posted[posting] - first
                scores = np.bincount(cell, self.weight[posting], (rows.stop - at + 1) * (end - first)).reshape(-1, end - first)
                reached = scores[:-1] + scores[1:] * joins_next[rows, None] >= 1
                found[rows] |= reached.any(1) & blocks_open[rows, b]
        return np.flatnonzero(found)

    def candidates(self, term: np.ndarray, segment: np.ndarray, joins_next: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Segment, item and score of every passage with a score of 1; a passage is two segments."""
        pairs = np.unique(segment * len(self.terms) + term)
        segment, term = np.divmod(pairs, len(self.terms))
        n = len(joins_next)
        both = lambda x: x + np.concatenate((x[1:], x[:1] * 0)) * joins_next.reshape(-1, *[1] * (x.ndim - 1))
        hopeful = np.flatnonzero(both(np.bincount(segment, self.most[term], n)) >= 1)
        if not len(hopeful):
            return
        near = np.zeros(n + 1, bool)
        near[hopeful] = near[hopeful + 1] = True
        kept = near[segment]
        segment, term = segment[kept], term[kept]
        bounds = np.stack([np.bincount(segment, self.block_most[term, b], n) for b in range(BLOCKS)], 1)
        blocks_open = both(bounds) >= 1
        blocks_open[~np.isin(np.arange(n), hopeful)] = False
        lo, hi = np.searchsorted(segment, np.arange(n)), np.searchsorted(segment, np.arange(n), "right")
        for s in self.promising(term, segment, joins_next, blocks_open).tolist():
            terms = np.unique(term[lo[s] : hi[s + 1] if joins_next[s] else hi[s]])
            at, _ = self.postings((terms[:, None] * BLOCKS + np.flatnonzero(blocks_open[s])).ravel())
            scores = np.bincount(self.posted[at], self.weight[at], len(self.items))
            for i in np.flatnonzero(scores >= 1).tolist():
                yield s, i, float(scores[i])

    def verify(self, item: Item, passage: list[str]) -> tuple[float, float]:
        """Shares of the question's runs of words and of the answer's words that a passage has."""
        runs, words = runs_of(item.question, self.run_words), set(item.answer)
        size = min(self.run_words, len(item.question))
        return len(runs & runs_of(passage, size)) / max(1, len(runs)), len(words & set(passage)) / len(words) if words else 1.0

    def search(self, part: pa.RecordBatch) -> dict[tuple[int, int], tuple[float, float, float]]:
        """For every text and item that it holds, the best passage's score and overlaps."""
        codes, counts, vocabulary = split_words(part.column("text"))
        vocabulary = [plain(w) for w in vocabulary]
        if "" in vocabulary:
            kept = np.array([w != "" for w in vocabulary])[codes]
            counts = np.bincount(np.repeat(np.arange(len(counts)), counts)[kept], minlength=len(counts))
            codes = codes[kept]
        term = np.fromiter((self.terms.get(w, -1) for w in vocabulary), np.int64, len(vocabulary))[codes]
        segments = -(-counts // self.passage)
        first, start = np.cumsum(segments) - segments, np.cumsum(counts) - counts
        doc_of = np.repeat(np.arange(len(counts)), counts)
        segment = first[doc_of] + (np.arange(len(codes)) - start[doc_of]) // self.passage
        doc_of_segment = np.repeat(np.arange(len(counts)), segments)
        joins_next = np.append(doc_of_segment[1:] == doc_of_segment[:-1], False) if len(doc_of_segment) else np.zeros(0, bool)
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        known = term >= 0
        for s, i, score in self.candidates(term[known], segment[known], joins_next):
            doc = int(doc_of_segment[s])
            begin = start[doc] + (s - first[doc]) * self.passage
            passage = [vocabulary[c] for c in codes[begin : min(begin + 2 * self.passage, start[doc] + counts[doc])]]
            question, answer = self.verify(self.items[i], passage)
            if question >= self.least and answer >= 0.5:
                found[doc, i] = max(found.get((doc, i), (0.0, 0.0, 0.0)), (score, question, answer))
        return found


def parse_items(benchmark: DataFrame) -> DataFrame:
    """The words of every item with a question, as ``item_id``, ``question`` and ``answer``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [Item.parse(*r) for r in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            words = [pa.array([getattr(i, c) for i in items], pa.list_(pa.string())) for c in ("question", "answer")]
            yield pa.RecordBatch.from_arrays([batch.column(0), *words], ["item_id", "question", "answer"])

    texts = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    parsed = texts.mapInArrow(run, "item_id bigint, question array<string>, answer array<string>")
    return cut_lineage(parsed.filter(F.size("question") > 0), "items")


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, run_words: int = 5, least: float = 0.8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Texts that hold a benchmark item, one row for each pair of them.

    A text holds an item if one passage has at least ``least`` of the runs of ``run_words`` words of its
    question and half of the words of its answer. Passages are stretches of twice the longest item's
    words, overlapping by half, over whole texts. Words are compared without regard to case and to
    punctuation at their ends. Returns ``doc_id``, ``item_id``, ``score`` (1 is the
    item's threshold), ``question_overlap`` and ``answer_overlap``. Null and empty texts and items match
    nothing; repeated rows repeat; other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    words = F.concat("question", "answer")
    items = parse_items(benchmark)
    totals = Totals(*items.agg(F.count("*"), F.avg(F.size(words)), F.max(F.size(words))).first())
    terms = items.select(F.explode(F.array_distinct(words)).alias("term"))
    frequency = cut_lineage(terms.groupBy("term").count(), "terms")
    parts = -(-totals.items // INDEX_ITEMS)
    schema = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"

    def search_part(k: int) -> DataFrame:
        some = items.filter(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(parts)) == k)
        known = frequency.join(some.select(F.explode(words).alias("term")), "term", "left_semi")
        parsed = [Item(*r) for r in some.orderBy("item_id", "question", "answer").collect()]
        if not parsed:
            return docs.sparkSession.createDataFrame([], schema)
        own = dict(map(tuple, known.orderBy("term").collect()))
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(parsed, totals, own, run_words, least))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                found = index.value.search(part)
                ids = part.column("doc_id").to_pylist()
                rows = [(ids[d], index.value.items[i].item_id, *values) for (d, i), values in sorted(found.items())]
                columns = list(zip(*rows)) if rows else [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                )

        return texts.mapInArrow(run, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for k in range(parts):
        found = found.union(search_part(k))
    return found.withColumnRenamed("doc_id", doc_id)
