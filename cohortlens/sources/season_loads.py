"""Loads of season files that readers see as a whole or not at all.

A load writes its shots and its quarantined lines into folders of its own, and then adds one row for
each file to the manifest. Readers only take folders that the manifest names. The manifest's new rows
are one small file, so a load appears in one step, and what a stopped load left is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import broadcast_if_small
from cohortlens.sources.season_files import FILE_TYPES, QUARANTINE_COLUMNS, parse_season_lines

MANIFEST = "file_name string, n_lines bigint, n_records bigint, n_quarantined bigint, n_skipped bigint, load string"
TABLES = {
    "shots": ", ".join(["file_name string, line_no int", *[f"{c.lower()} {t.simpleString()}" for c, t in FILE_TYPES.items()]]),
    "quarantine": ", ".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in QUARANTINE_COLUMNS),
}


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """What each published file gave; the store is made if there is none yet."""
    spark.createDataFrame([], MANIFEST).write.mode("append").parquet(f"{path}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{path}/manifest")


def publish_lines(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Load the files of (file_name, line_no, text) that the store at ``path`` does not have yet.

    Files are whole: all lines of a file come in one load. Published files are skipped before they are
    parsed. A file without valid records is published too.
    """
    known = broadcast_if_small(read_manifest(spark, path).select("file_name"))
    new, load = lines.join(known, "file_name", "left_anti"), uuid.uuid4().hex
    if new.isEmpty():
        return
    valid, quarantined = parse_season_lines(new)
    valid.write.parquet(f"{path}/shots/load={load}")
    quarantined.write.parquet(f"{path}/quarantine/load={load}")
    count = lambda rows, name: rows.groupBy("file_name").agg(F.count("*").alias(name))
    files = count(new, "n_lines").join(count(valid, "n_records"), "file_name", "left").join(count(quarantined, "n_quarantined"), "file_name", "left")
    files = files.na.fill(0).withColumn("n_skipped", F.col("n_lines") - F.col("n_records") - F.col("n_quarantined")).withColumn("load", F.lit(load))
    publish(files, path)


def publish(files: DataFrame, path: str) -> None:
    """Add a load's files to the manifest, which makes the load visible."""
    files.coalesce(1).write.mode("append").parquet(f"{path}/manifest")


def read_published(spark: SparkSession, path: str, table: str = "shots") -> DataFrame:
    """The ``shots`` or ``quarantine`` of all published loads."""
    loads = [r.load for r in read_manifest(spark, path).select("load").distinct().collect()]
    if not loads:
        return spark.createDataFrame([], TABLES[table])
    return spark.read.schema(TABLES[table]).parquet(*[f"{path}/{table}/load={load}" for load in loads])
