"""Toxicity scores on held-out invented texts."""

from __future__ import annotations

import random

from cohortlens.llm.toxicity import score_toxicity


def invented(n):
    # Invented insults in invented texts: two fixed words, and a stem with changing ends.
    draw, rows = random.Random(8), []
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randrange(2, 7)))
    for i in range(n):
        words, toxic = [word() for _ in range(draw.randrange(3, 120))], i % 4 == 0
        for _ in range(draw.randrange(1, 4) * toxic):
            words[draw.randrange(len(words))] = draw.choice(["zork", "Quilp!", "vrax" + word()])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    rows = invented(3000)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9000, None), (9001, "")], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 2000], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(scores) == 3002 and all(0 <= s <= 1 for s in scores.values()) and scores[9000] == scores[9001] < 0.3
    right = sum((scores[i] >= 0.3) == toxic for i, _, toxic in rows[2000:])
    assert right >= 960


def test_without_both_classes(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "doc_id long, text string")
    assert [r.score for r in score_toxicity(docs, spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int")).collect()] == [1.0] * 3
    assert score_toxicity(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
