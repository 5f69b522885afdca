"""The corpus operators applied to whole tables, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.alignment import align_tokens, count_pairs, weigh_links
from cohortlens.llm.bpe import token_digests
from cohortlens.llm.decontamination import find_benchmark_items
from cohortlens.llm.exact_dedup import find_copies
from cohortlens.llm.language_id import identify_language
from cohortlens.llm.line_dedup import remove_repeated_runs
from cohortlens.llm.merkle import leaf_digest, prove_rows
from cohortlens.llm.minhash import Similarity, find_near_copies
from cohortlens.llm.pseudonyms import pseudonymise
from cohortlens.llm.sharding import shard_by_size
from cohortlens.llm.toxicity import score_toxicity
from cohortlens.llm.url_rules import UrlRule, judge_urls
from cohortlens.llm.warc import assemble_transactions, read_archives, write_archives
from cohortlens.session import cut_lineage, work_path

URL_RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]
TOXIC_FROM = 0.3
DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PIECE_VOCABULARY = 32_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays of those equal but for white space."""
    return find_copies(read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and list how each was stored."""
    path = work_path(spark, "archives")
    write_archives(read(spark, data_dir, "pages"), path)
    records = cut_lineage(read_archives(spark, path), "records", "zstd")
    # A revisit has no payload of its own; its record tells size and digest.
    payload = F.col("capture.payload")
    captures = assemble_transactions(records).select(
        "capture_id", "capture.refers_to", F.map_from_entries(F.element_at("metadata", 1)["fields"])["page-id"].cast("long").alias("page_id"),
        F.coalesce(F.octet_length(payload).cast("long"), "capture.payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1(payload), "capture.payload_digest").alias("payload_digest"), F.col("capture.type").alias("record_type"),
    )
    revisited = captures.select(F.col("capture_id").alias("stored"), F.col("page_id").alias("stored_page"))
    return captures.join(revisited, F.col("refers_to") == F.col("stored"), "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("stored_page").alias("refers_to")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, learning from the labels of three quarters of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and mail addresses replaced.

    The key is the session's ``cohortlens.pseudonym.key``; without one, a key of this name is used,
    which is fit for trials only.
    """
    key = spark.conf.get("cohortlens.pseudonym.key", "cohortlens.pseudonym.key")
    return pseudonymise(read(spark, data_dir, "documents"), key).select("doc_id", "text", "replaced_values")


def documents_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into eight shards of nearly equal bytes, equal texts together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    dealt = shard_by_size(read(spark, data_dir, "documents"), F.xxhash64(text), F.col("doc_id"), size, 8)
    return dealt.select(
        "doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page by URL_RULES."""
    return judge_urls(read(spark, data_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of lines that an earlier place in the corpus has."""
    return remove_repeated_runs(read(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; token counts and digests of ids and decoded texts."""
    return token_digests(read(spark, data_dir, "documents"), tokenizer_file())


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 85% similarity of their runs of three words."""
    return find_near_copies(read(spark, data_dir, "documents"), Similarity(words=3, percent=85))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, one row for each pair of them."""
    return find_benchmark_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def proven_documents(docs: DataFrame) -> DataFrame:
    """Prove documents as they are found now against a Merkle tree over them as recorded.

    ``found_text`` is the text as it is found. ``verified`` tells whether it leads to the recorded root.
    """
    recorded = leaf_digest([F.col(c) for c in DOCUMENT_FIELDS])
    found = leaf_digest([F.col(c) for c in [*DOCUMENT_FIELDS[:-1], "found_text"]])
    return prove_rows(docs, "doc_id", "source", recorded, found).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document, weighed by the whole corpus."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokens(read(spark, data_dir, "documents"), *files)
    aligned = cut_lineage(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    weights = weigh_links(aligned, count_pairs(aligned, PIECE_VOCABULARY), "row")
    weight = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return aligned.join(weights, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", weight("n_best"), weight("count_sum"), "groups_sha256"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of the ids."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return identify_language(docs, docs.filter(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
