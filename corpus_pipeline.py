"""Prepare a corpus for training: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before it kept, and
returns a DataFrame. All but the last return the columns of ``documents``. ``sf_dir`` holds the
tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.bpe import encode_texts
from cohortlens.llm.decontamination import find_benchmark_items
from cohortlens.llm.line_dedup import remove_repeated_runs
from cohortlens.llm.minhash import find_near_copies
from cohortlens.llm.queries import TOXIC_FROM, read, tokenizer_file
from cohortlens.llm.toxicity import score_toxicity
from cohortlens.session import broadcast_if_small, cut_lineage, work_path


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among those of ``dropped``.

    The ids are written first, so that they can be counted and broadcast. Whole texts are shuffled only
    if there are too many ids for that.
    """
    ids = cut_lineage(dropped.select("doc_id").distinct(), "dropped")
    return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic, learning from all labels."""
    return without(docs, score_toxicity(docs, read(spark, sf_dir, "labels")).filter(F.col("score") >= TOXIC_FROM))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages of lines that an earlier document has; ``n_chars`` follows the text."""
    cleaned = remove_repeated_runs(docs)
    n_chars = F.when(F.col("removed_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    return without(docs, find_near_copies(docs).filter(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without(docs, find_benchmark_items(docs, read(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with the text decoded from them."""
    return encode_texts(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again by the next."""
    docs, folder = read(spark, sf_dir, "documents"), work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
