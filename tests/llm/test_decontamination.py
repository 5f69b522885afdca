"""Benchmark items in texts against comparing every item with every passage in plain Python."""

from __future__ import annotations

import random
import re
import sys
from collections import Counter

import pyarrow as pa

from cohortlens.llm import decontamination
from cohortlens.llm.decontamination import Item, ItemIndex, Totals, find_benchmark_items


def invented(draw, words):
    return " ".join("".join(draw.choices("abcde", k=draw.randrange(1, 4))) + draw.choice(["", "", "", ".", ","]) for _ in range(words))


def rows(draw):
    items = [(i, invented(draw, draw.randrange(8, 50))) for i in range(60)]
    docs = []
    for i in range(300):
        words = invented(draw, draw.randrange(400)).split()
        if i % 3 == 0:
            copy = draw.choice(items)[1].upper().split()
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = "other"
            at = draw.randrange(len(words) + 1)
            words[at:at] = copy
        docs.append((i, draw.choice([" ", "\n"]).join(words)))
    return items, docs


def expected(items, docs):
    plain = lambda text: re.findall(r"[a-z]+", text.lower())
    five = lambda words: {" ".join(words[k : k + 5]) for k in range(len(words) - 4)}
    parsed = []
    for i, text in items:
        # The last sentence is the answer: what follows the last full stop before another word.
        stops = [m.end() for m in re.finditer(r"\.(?=\s+\S)", text)]
        question, answer = (text[: stops[-1]], text[stops[-1] :]) if stops else (text, "")
        parsed.append((i, plain(question), set(plain(answer))))
    longest = max(len(plain(text)) for _, text in items)
    out = set()
    for d, text in docs:
        words = plain(text)
        for at in range(0, len(words), longest):
            passage = words[at : at + 2 * longest]
            runs = five(passage)
            for i, question, answer in parsed:
                if len(question) >= 5:
                    enough = len(five(question) & runs) >= 0.8 * len(five(question))
                else:
                    enough = any(passage[k : k + len(question)] == question for k in range(len(passage)))
                if enough and len(answer & set(passage)) >= len(answer) / 2:
                    out.add((d, i))
    return out


def test_no_passage_is_lost(spark):
    items, docs = rows(random.Random(6))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), benchmark).collect()
    want = expected(items, docs)
    assert len(want) > 60 and {(r.doc_id, r.item_id) for r in found} == want
    assert len(found) == len(want)


def test_rows_and_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    items, docs = rows(random.Random(6))
    docs, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    search = lambda: sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in find_benchmark_items(docs, benchmark).collect())
    whole = search()
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 25)
    assert len(whole) > 60 and search() == whole


def test_odd_tables(spark):
    benchmark = spark.createDataFrame([(1, None), (2, " "), (3, "a b c d e f. g"), (3, "a b c d e f. g"), (4, "short")], "item_id long, text string")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x a b c d e f. g"), (4, "z " * 90_000)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()} == {(3, 3)}
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0
    assert find_benchmark_items(docs.limit(0), benchmark).count() == 0


def test_capitals_and_punctuation_do_not_hide_items(spark):
    item = "Où se trouve l'école où étudiait Émile, à côté de la Straße? Paris."
    texts = [item, item.upper(), item + "!!", f"«{item}»", item.replace(" ", " — "), item.replace("Paris", "Rome")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.question_overlap, r.answer_overlap) for r in found) == [(i, 1.0, 1.0) for i in range(5)]


def test_passages_with_just_enough_runs_are_found(spark):
    words = [f"word{k}" for k in range(14)]
    alone = [(1, " ".join(words) + ". Answer.")]
    # Items that differ in one rare word only, which a text may lack.
    alike = [(i, " ".join([*words[:13], f"name{i}"])) for i in range(50)]
    for items, text in ((alone, " ".join(words[:12]) + " answer"), (alike, " ".join(words[:13]))):
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        found = find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
        assert sorted(r.item_id for r in found) == [i for i, _ in items]


def test_rows_and_scores_do_not_depend_on_how_many_postings_are_read_at_once(monkeypatch):
    items, docs = rows(random.Random(6))
    index, texts = index_of(items), pa.record_batch({"text": [text for _, text in docs]})
    whole = index.search(texts)
    monkeypatch.setattr(decontamination, "POSTINGS", 1)
    assert len(whole) > 60 and index.search(texts) == whole


def test_passages_without_items_are_not_scored_one_by_one():
    draw = random.Random(3)
    common, rare = [f"common{k}" for k in range(20)], [f"rare{k}" for k in range(1000)]
    index = index_of([(i, " ".join(draw.sample(common, 10) + draw.sample(rare, 20))) for i in range(200)])
    # Every passage has words of many items, but few of any single one.
    text = " ".join(" ".join(draw.sample(common, 15) + draw.sample(rare, 200)) for _ in range(500))

    def calls(texts):
        made = Counter()
        sys.setprofile(lambda frame, event, arg: made.update([event]))
        try:
            assert not index.search(pa.record_batch({"text": texts}))
        finally:
            sys.setprofile(None)
        return made.total()

    calls([text])  # what is loaded at first use does not count
    assert calls([text] * 4) < 1.5 * calls([text])


def index_of(items):
    parsed = [Item.parse(*item) for item in items]
    words = [item.question + item.answer for item in parsed]
    totals = Totals(len(parsed), sum(map(len, words)) / len(words), max(map(len, words)))
    return ItemIndex(parsed, totals, Counter(t for w in words for t in sorted(set(w))), 5, 0.8)
