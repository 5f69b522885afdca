"""Web archives (WARC): write captures as records, read archives, and assemble transactions."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import broadcast_if_small, cut_lineage

LINE = "\r\n"
RECORD = (
    "record_id string, type string, target_uri string, date string, concurrent_to array<string>, refers_to string, "
    "http_headers string, payload binary, payload_bytes bigint, payload_digest string, fields map<string,string>"
)
# Smaller payloads are stored every time; a revisit record would save little.
REVISIT_BYTES = 1000


def record_uri(kind: str, page_id: Column) -> Column:
    """A record's identifier, the same whenever the same capture is written."""
    h = F.md5(F.concat(F.lit(f"{kind}:"), page_id.cast("string")))
    groups = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def record(headers: dict[str, Column | str], block: Column) -> Column:
    """A record's text without its end; headers that are null are left out."""
    named = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *named, length), F.lit(LINE * 2), block)


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write every page as a transaction of a response or revisit, a request and a metadata record.

    Of pages with equal payloads of REVISIT_BYTES or more, the one with the largest id holds the
    payload and the others are revisits of it. Request and metadata name the capture as concurrent.
    Text is stored in UTF-8; a null payload is empty and a null URL has no target. A repeated row
    is written again. The files are gzip-compressed and written by Spark, so ``path`` can be in any store.
    """
    target = F.replace(F.replace(F.col(url), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).alias("id"), target.alias("url"), body.alias("body"))
    rows = rows.withColumns({"digest": F.sha1("body"), "size": F.octet_length("body")})
    large = rows.filter(F.col("size") >= REVISIT_BYTES)
    stored = large.groupBy("digest", "size").agg(F.max("id").alias("stored_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # Payloads stay where they were read, unless very many of them are repeated.
    stored = broadcast_if_small(cut_lineage(stored, "stored"))
    rows = rows.join(stored, ["digest", "size"], "left").withColumn("again", F.coalesce(F.col("stored_id") != F.col("id"), F.lit(False)))

    own = record_uri("response", F.col("id"))
    common = {"WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"), "WARC-Target-URI": F.col("url")}
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("size").cast("string"), F.lit(LINE * 2)
    )
    capture = record(
        {
            "WARC-Type": F.when(F.col("again"), "revisit").otherwise("response"), "WARC-Record-ID": own, **common,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
            "WARC-Profile": F.when(F.col("again"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "WARC-Refers-To": F.when(F.col("again"), record_uri("response", F.col("stored_id"))),
            "Content-Type": "application/http; msgtype=response",
        },
        F.when(F.col("again"), http).otherwise(F.concat(http, F.col("body").cast("string"))),
    )
    place = F.regexp_extract("url", r"^[^:]*://([^/?#]*)([^#]*)", 2)
    request = record(
        {"WARC-Type": "request", "WARC-Record-ID": record_uri("request", F.col("id")), "WARC-Concurrent-To": own, **common,
         "Content-Type": "application/http; msgtype=request"},
        F.concat(F.lit("GET "), F.when(F.coalesce(place, F.lit("")) == "", "/").otherwise(place), F.lit(f" HTTP/1.1{LINE * 2}")),
    )
    metadata = record(
        {"WARC-Type": "metadata", "WARC-Record-ID": record_uri("metadata", F.col("id")), "WARC-Concurrent-To": own, **common,
         "Content-Type": "application/warc-fields"},
        F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit(LINE)),
    )
    # Two line ends close a record, so records can be written as lines that end so.
    records = rows.select(F.explode(F.array(capture, request, metadata)))
    records.write.options(lineSep=LINE * 2, compression="gzip").text(path)


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an archive, in the order of RECORD."""
    while line := file.readline():
        if not line.strip():
            continue
        headers: dict[str, list[str]] = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(name.strip().lower(), []).append(value.strip())
        one = lambda name: headers.get(name, [None])[0]
        block = file.read(int(one("content-length") or 0))
        http, body, size, fields = None, block, len(block), None
        if (one("content-type") or "").startswith("application/http"):
            head, _, body = block.partition(b"\r\n\r\n")
            http, size = head.decode("utf-8", "replace"), len(body)
        elif one("content-type") == "application/warc-fields":
            lines = [x.partition(":") for x in block.decode("utf-8", "replace").splitlines() if ":" in x]
            fields = [(name.strip(), value.strip()) for name, _, value in dict.fromkeys(lines)]
            fields = list(dict(fields).items())
        digest = hashlib.sha1(body).hexdigest()
        if one("warc-type") == "revisit":  # describes a payload that another record holds
            told = [x.partition(":")[2].strip() for x in (http or "").splitlines() if x.lower().startswith("content-length:")]
            body, size, digest = None, int(told[0]) if told else None, plain_digest(one("warc-payload-digest"))
        yield (
            one("warc-record-id"), one("warc-type"), one("warc-target-uri"), one("warc-date"), headers.get("warc-concurrent-to", []),
            one("warc-refers-to"), http, body, size, digest, fields,
        )


def plain_digest(label: str | None) -> str | None:
    """The lower-case hex form of a labelled SHA-1 digest, which archives write in base 32 or hex."""
    value = (label or "").partition(":")[2]
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower() or None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, plain or gzip-compressed, with columns RECORD.

    Sizes and digests are those of the full payload, for a revisit too. One task holds one
    archive file at a time as it is stored, and unpacks it piece by piece.
    """
    names = [c.split(" ")[0] for c in RECORD.split(", ")]
    text = pa.string()
    kinds = [text, text, text, text, pa.list_(text), text, text, pa.binary(), pa.int64(), text, pa.map_(text, text)]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = io.BytesIO(content.as_buffer())
                if file.getbuffer()[:2] == b"\x1f\x8b":
                    file = io.BufferedReader(gzip.GzipFile(fileobj=file), 1 << 20)
                rows, size = [], 0
                for row in parse_records(file):
                    rows.append(row)
                    size += len(row[7] or b"") + 500
                    if size > 4 << 20:
                        yield pack(rows)
                        rows, size = [], 0
                if rows:
                    yield pack(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row for each capture, with its request and metadata records nested in it.

    Records belong together if one names the other as concurrent, in either direction. ``capture``
    is the response or revisit, ``requests`` and ``metadata`` are arrays, empty if there are none.
    Requests and metadata whose capture is missing share a row under the identifier they name, with
    a null capture. A map cannot be told apart in a set, so nested records have their fields as an array
    of entries. Records that name nothing, and other kinds of records, are no part of a transaction.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    captures = records.filter(F.col("type").isin("response", "revisit")).select(F.col("record_id").alias("capture_id"), whole.alias("capture"))
    parts = records.filter(F.col("type").isin("request", "metadata"))
    named = parts.select(F.explode("concurrent_to").alias("capture_id"), "type", whole.alias("part"))
    naming = captures.select("capture_id", F.explode("capture.concurrent_to").alias("record_id"))
    back = parts.select("record_id", "type", whole.alias("part")).join(naming, "record_id").select("capture_id", "type", "part")
    of = lambda kind: F.collect_set(F.when(F.col("type") == kind, F.col("part")))
    grouped = named.union(back).withColumn("part", F.col("part").withField("fields", F.map_entries("part.fields")))
    grouped = grouped.groupBy("capture_id").agg(of("request").alias("requests"), of("metadata").alias("metadata"))
    none = lambda c: F.coalesce(F.col(c), F.array().cast(grouped.schema[c].dataType))
    return captures.join(grouped, "capture_id", "full").select("capture_id", "capture", none("requests").alias("requests"), none("metadata").alias("metadata"))
