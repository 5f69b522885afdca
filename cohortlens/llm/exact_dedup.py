"""Exact duplicates by recipes of content-defined chunks.

Texts are compared without white space. Each is cut into chunks at places that its own content
sets, so equal texts give equal chunks, and so do equal passages once their cuts fall in step. Chunks are deduplicated once, which
also proves that an identifier stands for one chunk only; from then on a text is its list of chunk
identifiers, and texts are equal when these lists are. Long texts move at most once, as chunks.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A chunk ends with the first end of a sentence after 256 characters, or after 4096 characters.
CHUNK = r"(?s).{256,4095}?[.!?。！？]|.{1,4096}"


def chunk_identifier(chunk: Column, salt: int) -> Column:
    """128 bits of a salted digest of the chunk."""
    return F.unhex(F.md5(F.concat(F.lit(f"{salt}:"), chunk)))


def find_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    identify: Callable[[Column, int], Column] = chunk_identifier,
) -> DataFrame:
    """Group rows whose texts are equal but for white space, and choose the one that stays.

    Returns a row for every row of ``docs``: its id, ``keep_id`` (the id of the group's row with
    the most characters in its original text, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space. Null texts count as empty, and all empty
    texts are one group. A repeated row is kept or dropped with its copy, as both have one id;
    null ids come last in the choice. Other columns are ignored.
    """
    norm = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.char_length(F.col(text)), F.lit(0)).alias("n_points"), norm.alias("norm")
    )
    chunks = F.regexp_extract_all("norm", F.lit(CHUNK), F.lit(0))
    for salt in count():
        found = rows.select(F.explode(chunks).alias("chunk")).select(identify(F.col("chunk"), salt).alias("id"), "chunk")
        if found.distinct().groupBy("id").count().filter("count > 1").isEmpty():
            break
    recipes = cut_lineage(
        rows.select(
            "doc_id", "n_points", F.sha2("norm", 256).alias("text_sha256"),
            F.transform(chunks, lambda c: identify(c, salt)).alias("recipe"),
        ),
        "recipes",
    )
    # ~id falls as the id grows, so the largest pair has the most characters and the smallest id.
    groups = recipes.groupBy("recipe").agg(
        F.max(F.struct("n_points", F.bitwise_not("doc_id").alias("order"))).alias("best"), F.count("*").alias("size")
    )
    # Written first, so that the join can split a group that holds much of the corpus.
    groups = cut_lineage(groups.filter("size > 1"), "groups")
    keep_id = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.bitwise_not("best.order"))
    return recipes.join(groups, "recipe", "left").select(
        F.col("doc_id").alias(doc_id), keep_id.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256",
    )
