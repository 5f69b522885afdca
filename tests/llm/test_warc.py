"""Archives are written and read back without loss, and records find their captures."""

from __future__ import annotations

import gzip
import hashlib

from cohortlens.llm.warc import RECORD, assemble_transactions, read_archives, write_archives
from cohortlens.session import work_path

PAGE = "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40


def test_round_trip(spark):
    pages = [
        (1, "http://a/x?y#z", PAGE), (2, "http://b", PAGE), (3, None, PAGE), (4, "http://c\r\nWARC-Type: x", "short"), (5, "http://d", "short"),
        (6, "http://e", None), (7, "http://f", ""), (8, "http://g", "x" * 3_000_000),
    ]
    path = work_path(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    rows = assemble_transactions(read_archives(spark, path)).collect()
    assert len(rows) == len(pages)
    found = {int(dict(r.metadata[0].fields)["page-id"]): r for r in rows}
    for i, url, html in pages:
        capture, payload = found[i].capture, (html or "").encode()
        assert (capture.payload_bytes, capture.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert capture.type == ("revisit" if i in (1, 2) else "response")
        assert capture.refers_to == (found[3].capture_id if i in (1, 2) else None)
        assert capture.payload == (None if i in (1, 2) else payload)
        assert capture.target_uri == (url and url.replace("\r", "%0D").replace("\n", "%0A"))
        assert len(found[i].requests) == len(found[i].metadata) == 1 and found[i].requests[0].http_headers.startswith("GET /")


def test_foreign_archives_and_missing_captures(spark, tmp_path):
    def record(kind, name, more="", block=b"", content="application/http"):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\n{more}Content-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n"
        return head.encode() + block + b"\r\n\r\n"

    records = [
        record("warcinfo", "<i>", content="application/warc-fields"), record("request", "<q>", block=b"GET / HTTP/1.1\r\n\r\n"),
        record("response", "<r>", "WARC-Concurrent-To: <q>\r\n", b"HTTP/1.1 200 OK\r\n\r\nbody"),
        record("revisit", "<v>", "WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\n"),
        record("metadata", "<m>", "WARC-Concurrent-To: <gone>\r\n", b"a: 1\r\na: 2\r\n", "application/warc-fields"),
    ]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:3])))
    (tmp_path / "two.warc").write_bytes(b"".join(records[3:]))
    found = {r.capture_id: r for r in assemble_transactions(read_archives(spark, str(tmp_path))).collect()}
    assert set(found) == {"<r>", "<v>", "<gone>"}
    assert found["<r>"].capture.payload == b"body" and [q.record_id for q in found["<r>"].requests] == ["<q>"]
    assert found["<v>"].capture.payload_digest == hashlib.sha1(b"").hexdigest() and found["<v>"].requests == []
    assert found["<gone>"].capture is None and found["<gone>"].metadata[0].record_id == "<m>"


def test_no_records(spark):
    assert assemble_transactions(spark.createDataFrame([], RECORD)).count() == 0
