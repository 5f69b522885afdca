"""Stages that drop documents leave the texts of the others where they are read."""

from __future__ import annotations

import corpus_pipeline


def test_dropping_near_copies_does_not_shuffle_texts(spark):
    words = [f"w{k}" for k in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:59], "other"])), (3, "a text of its own"), (3, "a text of its own"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, None), (1, rows[0][1]), (3, rows[2][1]), (3, rows[2][1])]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
