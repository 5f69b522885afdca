"""Queries over whole tables handle whole rows, not only the columns that they list."""

from __future__ import annotations

import hashlib
import zlib

from cohortlens.llm import queries


def test_shards_get_whole_documents(spark, tmp_path, monkeypatch):
    texts = {i: f"text {i} é" * (i % 5) for i in range(40)} | {40: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    dealt = []
    deal = queries.shard_by_size
    monkeypatch.setattr(queries, "shard_by_size", lambda *given: dealt.append(deal(*given)) or dealt[0])
    found = {r.doc_id: (r["size"], r.text_crc32) for r in queries.documents_in_shards(spark, str(tmp_path)).collect()}
    assert found == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    assert {r.doc_id: r.text for r in dealt[0].collect()} == texts


def test_transactions_hold_their_pages(spark, tmp_path, monkeypatch):
    pages = {1: "é" * 900, 2: "é" * 900, 3: "short", 4: ""}
    rows = [(i, f"http://a/{i}", html) for i, html in pages.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assembled = []
    assemble = queries.assemble_transactions
    monkeypatch.setattr(queries, "assemble_transactions", lambda records: assembled.append(assemble(records)) or assembled[0])
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.refers_to) for r in queries.archived_pages(spark, str(tmp_path)).collect()}
    assert found == {i: (len(t.encode()), hashlib.sha1(t.encode()).hexdigest(), 2 if i == 1 else None) for i, t in pages.items()}
    held = [r.payload for r in assembled[0].select("capture.payload").collect() if r.payload is not None]
    assert sorted(held) == sorted(t.encode() for i, t in pages.items() if i != 1)
