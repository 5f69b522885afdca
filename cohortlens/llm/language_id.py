"""Language of texts by rank order of their n-grams.

Every language has a profile: its most frequent runs of one to three letters within words, in order of
frequency. A text is ranked in the same way and gets the language whose profile has its n-grams least
out of place. Words are counted first, and n-grams are taken from distinct words only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.words import split_words, text_slices

LONGEST = 3
PROFILE = 400
UNKNOWN = "und"
# Bits of a code point; n-grams of up to three fit into a 64-bit integer.
POINT_BITS = 21


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The words of each text as ``split_words`` gives them, in lower case and of letters and marks only."""
    return split_words(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM]+", " "), lower=False)


def word_grams(vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of each word with a space on both sides, and how many each word has.

    An n-gram is its code points, ``POINT_BITS`` bits each. A space alone is none.
    """
    padded = [f" {w} " for w in vocabulary]
    points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(np.int64)
    lengths = np.array([len(w) for w in padded], np.int64)
    word = np.repeat(np.arange(len(padded)), lengths)
    grams, owners, code = [points[points != 32]], [word[points != 32]], points
    for n in range(2, LONGEST + 1):
        code = (code[:-1] << POINT_BITS) | points[n - 1 :]
        inside = word[: len(code)] == word[n - 1 :]
        grams.append(code[inside])
        owners.append(word[: len(code)][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(grams)[order], np.bincount(owner, minlength=len(padded))


def expand(codes: np.ndarray, per_word: np.ndarray) -> np.ndarray:
    """Positions in a flat list of n-grams, word by word, of those that the words ``codes`` have."""
    n, first = per_word[codes], np.cumsum(per_word) - per_word
    return np.arange(n.sum()) + np.repeat(first[codes] - np.cumsum(n) + n, n)


class Profiles(NamedTuple):
    """Known n-grams in ascending order, and the rank of each in every language (its size if missing)."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def learn_profiles(texts: DataFrame, size: int = PROFILE) -> Profiles:
    """Count n-grams over all ``texts`` (text, lang) and rank the ``size`` most frequent of each language.

    Rows without a language or letters teach nothing. Of equally frequent n-grams, those that sort
    first lead. The driver gets ``size`` rows for each language.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            codes, counts, vocabulary = letter_words(part.column("text"))
            if not vocabulary:
                continue
            grams, per_word = word_grams(vocabulary)
            distinct, gram = np.unique(grams, return_inverse=True)
            langs = part.column("lang").dictionary_encode()
            of_word = np.repeat(langs.indices.to_numpy(), counts)
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                words = np.bincount(codes[of_word == i], minlength=len(vocabulary))
                n = np.bincount(gram, np.repeat(words, per_word), len(distinct)).astype(np.int64)
                seen = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(distinct[seen]), pa.array(n[seen])], ["lang", "gram", "n"])

    counted = texts.filter("lang is not null").select("text", "lang").mapInArrow(run, "lang string, gram long, n long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", rank).filter(F.col("rank") <= size)
    rows = ranked.select("lang", "gram", "rank").collect()
    languages, grams = sorted({r.lang for r in rows}), np.array(sorted({r.gram for r in rows}), np.int64)
    ranks = np.full((len(grams), len(languages)), size, np.int64)
    for r in rows:
        ranks[np.searchsorted(grams, r.gram), languages.index(r.lang)] = r.rank - 1
    return Profiles(languages, grams, ranks)


def out_of_place(texts: pa.Array, profiles: Profiles, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How far the n-grams of each text are from their places in every profile, and how many it has ranked."""
    codes, counts, vocabulary = letter_words(texts)
    distance, ranked = np.zeros((len(counts), len(profiles.languages)), np.int64), np.zeros(len(counts), np.int64)
    if not vocabulary:
        return distance, ranked
    grams, per_word = word_grams(vocabulary)
    distinct, gram = np.unique(grams, return_inverse=True)
    # Each distinct word of a text once, with its count.
    pairs, times = np.unique(np.repeat(np.arange(len(counts)), counts) * len(vocabulary) + codes, return_counts=True)
    doc, word = pairs // len(vocabulary), pairs % len(vocabulary)
    keys = np.repeat(doc, per_word[word]) * len(distinct) + gram[expand(word, per_word)]
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], np.repeat(times, per_word[word])[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    n, doc, gram = np.add.reduceat(weights, first), keys[first] // len(distinct), keys[first] % len(distinct)
    order = np.lexsort((gram, -n, doc))
    doc, gram = doc[order], gram[order]
    rank = np.arange(len(doc)) - np.searchsorted(doc, doc)
    top = rank < size
    doc, gram, rank = doc[top], distinct[gram[top]], rank[top]
    at = np.minimum(np.searchsorted(profiles.grams, gram), len(profiles.grams) - 1)
    known = profiles.grams[at] == gram
    for i in range(len(profiles.languages)):
        off = np.where(known & (profiles.ranks[at, i] < size), np.abs(profiles.ranks[at, i] - rank), size)
        distance[:, i] = np.bincount(doc, off, len(counts))
    return distance, np.bincount(doc, minlength=len(counts))


def identify_language(docs: DataFrame, labelled: DataFrame, size: int = PROFILE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every text, ``lang_pred``, learned from ``labelled`` (text, lang).

    ``score`` is 1 for n-grams that all stand in their places and 0 if the profile has none of them. Of
    equally close languages, the first by name is taken. Texts that are null or have no letter are
    ``und`` with score 0, and so are all if nothing was learned. Repeated rows repeat; only id and text
    of ``docs`` are read.
    """
    profiles = learn_profiles(labelled, size)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*profiles.languages, UNKNOWN])
        for part in text_slices(batches):
            if profiles.languages:
                distance, ranked = out_of_place(part.column("text"), profiles, size)
                best = np.where(ranked > 0, distance.argmin(1), len(profiles.languages))
                score = np.where(ranked > 0, 1 - distance.min(1) / (np.maximum(ranked, 1) * size), 0.0)
            else:
                best, score = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), names.take(pa.array(best)), pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double").withColumnRenamed("doc_id", doc_id)
