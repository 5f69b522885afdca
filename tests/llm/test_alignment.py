"""Aligned tokens equal a plain walk over both token lists, and weights a plain count."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import alignment
from cohortlens.llm.alignment import Aligner, align_tokens, count_pairs, weigh_links

PIECES = 32_000
TEXTS = [
    None, "", " ", "  ", "a ", "a  b ", " lead", "Plain words, twice: plain words!", "\n\n x\n  y", "tab\t tab", "\r\n a \r\n",
    "　x \x1c y  z", "漢字 𓀀 é", "é ﬁ ½", "a\x00b c", "▁x", "foo ▁ bar", "<|endoftext|> <s> <0x41>", "x" * 3000, "😀" * 50 + " 😀",
    "Plain words, twice: plain words!", "long " * 40_000,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")]


def walk(aligner, text):
    """Numbers of tokens, groups and links, the digest of the groups, and all links of a text."""
    none = (0, 0, 0, 0, ""), []
    if not text:
        return none
    a, b = aligner.byte_level.encode(" " + text, add_special_tokens=False).ids, aligner.pieces.encode(text)
    spans, ends = [], []
    for ids, spelling in ((a, aligner.bytes_a), (b, aligner.bytes_b)):
        at, own, data = 0, [], b""
        for i in ids:
            token = spelling[i].as_py()
            own.append((at, at + len(token), i))
            at, data = at + len(token), data + token
        if data != (" " + text).encode():
            return none
        spans.append(own)
        ends.append({end for _, end, _ in own})
    groups, start = [], 0
    for end in sorted(ends[0] & ends[1]):
        groups.append("|".join(",".join(str(i) for lo, hi, i in own if start <= lo and hi <= end) for own in spans))
        start = end
    links = [(i, j) for lo, hi, i in spans[0] for from_, to, j in spans[1] if from_ < hi and lo < to]
    return (len(a), len(b), len(groups), len(links), sha256(";".join(groups).encode()).hexdigest()), links


def test_equals_a_plain_walk(spark, files):
    aligner, short = Aligner(*files), [t for t in TEXTS if len(t or "") < 10_000]
    rows = [(i, t, 0) for i, t in enumerate(short)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, linked int")
    aligned = align_tokens(docs, *files).cache()
    found = {r.doc_id: r for r in aligned.collect()}
    walked = {i: walk(aligner, t) for i, t, _ in rows}
    for i, (numbers, links) in walked.items():
        assert (found[i].n_a, found[i].n_b, found[i].n_groups, found[i].n_links, found[i].groups_sha256) == numbers, short[i]
        assert sorted(found[i].linked + found[i].linked_again) == sorted(a * PIECES + b for a, b in links)
        assert len(found[i].linked) == len(set(links))

    texts = Counter(pair for _, links in walked.values() for pair in set(links))
    most = Counter()
    for (a, _), n in texts.items():
        most[a] = max(most[a], n)
    expected = {i: (sum(texts[p] for p in links), sum(texts[p] == most[p[0]] for p in links)) for i, (_, links) in walked.items() if links}
    pairs = count_pairs(aligned, PIECES)
    for room in (alignment.BROADCAST_PAIRS, 20, 0):  # all pairs, some or none fit
        weights = weigh_links(aligned, pairs, "doc_id", room).collect()
        assert {r.doc_id: (r.count_sum, r.n_best) for r in weights} == expected


def test_long_texts_and_little_memory(files, monkeypatch):
    whole = Aligner(*files)
    text = " " + TEXTS[-1].strip()
    stretches = whole.cut(text)
    assert "".join(stretches) == text and len(stretches) == 40_000
    monkeypatch.setattr(alignment, "REMEMBERED_BYTES", 0)
    assert Aligner(*files).align(stretches[:50]) == whole.align(stretches)[:50]


def test_empty_table(spark, files):
    aligned = align_tokens(spark.createDataFrame([], "doc_id int, text string"), *files)
    assert aligned.collect() == [] and dict(aligned.dtypes)["doc_id"] == "int"
    assert weigh_links(aligned, count_pairs(aligned, PIECES), "doc_id").collect() == []


def test_repeated_rows(spark, files):
    docs = spark.createDataFrame([(1, "one two")] * 3, "doc_id long, text string")
    found = align_tokens(docs, *files).withColumn("row", F.monotonically_increasing_id())
    assert found.count() == 3
    assert {r.n for r in count_pairs(found, PIECES).collect()} == {3}
