"""Structured Streaming jobs over delivered shot records and raw season files.

Every job reads a folder as a file stream with a declared schema, keeps its progress
and state in a checkpoint folder on shared storage, and writes through a sink that a
restart cannot duplicate: the Parquet file sink, per-batch folders replaced on
replay, or an idempotent upsert. By default a job processes whatever has landed and
stops, which suits scheduled runs; given ``every``, the same job keeps running on a
processing-time trigger.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortlens.functions.dates import game_day, utc_date, utc_day_start_micros
from cohortlens.functions.labels import with_labels
from cohortlens.operators.cohort import COHORT, distinct_members
from cohortlens.operators.curate import upsert_latest
from cohortlens.session import broadcast_if_small
from cohortlens.sources.season_files import number_lines, parse_season_lines, stream_raw_lines, write_season_table
from cohortlens.sources.tables import RECORD_KEY, SHOT_SCHEMA
from cohortlens.streaming.changelog import batch_writer, read_latest

INGEST_BATCH = "ingest_batch"


def shot_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Shot records landing as Parquet files in ``folder``, with the declared schema."""
    # Files count however much older they are than the newest one seen.
    reader = spark.readStream.schema(SHOT_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available(
    writer: DataStreamWriter, checkpoint: str, path: str | None = None, every: str | None = None
) -> StreamingQuery:
    """Start the query with its progress in ``checkpoint``.

    Without ``every`` it processes everything that has landed and stops (for scheduled
    runs); with ``every`` (for example ``"1 minute"``) it keeps running on that trigger
    and the running query is returned.
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    query = w.start(path) if path else w.start()
    if not every:
        query.awaitTermination()
    return query


# ---- flag and append -------------------------------------------------------------


def flag_allstar_stream(shots: DataFrame, roster: DataFrame) -> DataFrame:
    """Label arriving shots and flag all-star shooters against a roster read once.

    The roster's distinct names are the static side of a stream-static left join,
    broadcast after a size check, so the flag never depends on arrival order.
    """
    keys = distinct_members(roster, ["player"]).select(
        F.col("player").alias("player_name"), F.lit(1).alias("__flag")
    )
    joined = with_labels(shots).join(broadcast_if_small(keys), "player_name", "left")
    return joined.withColumn(COHORT, F.coalesce(F.col("__flag"), F.lit(0))).drop("__flag")


FLAGGED_COLUMNS = [*RECORD_KEY, "player_name", "shot_outcome", "shot_value", COHORT]


def append_flagged(
    spark: SparkSession, source: str, roster: DataFrame, out: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append labelled, flagged rows to the Parquet table ``out`` (exactly once)."""
    stream = flag_allstar_stream(shot_stream(spark, source), roster).select(*FLAGGED_COLUMNS)
    return run_available(stream.writeStream.format("parquet").outputMode("append"), checkpoint, out, every)


# ---- running totals --------------------------------------------------------------


def outcome_totals_stream(shots: DataFrame, roster: DataFrame) -> DataFrame:
    """Running attempts, makes and points per season and cohort."""
    flagged = flag_allstar_stream(shots, roster)
    return flagged.groupBy("season_1", COHORT).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("shot_outcome") == 1).alias("makes"),
        F.sum("shot_value").cast("long").alias("points"),
    )


def player_points_stream(shots: DataFrame) -> DataFrame:
    """Running attempts and points per player."""
    return with_labels(shots).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("shot_value").cast("long").alias("points")
    )


def write_running_totals(
    aggregated: DataFrame, log_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a batch change log."""
    writer = aggregated.writeStream.outputMode("update").foreachBatch(batch_writer(log_path))
    return run_available(writer, checkpoint, every=every)


# ---- lateness ------------------------------------------------------------------


def late_arrivals_stream(shots: DataFrame, days: int = 3) -> DataFrame:
    """Rows landing more than ``days`` days after their game day, one by one and without state."""
    late = shots.withColumn("game_day", game_day("game_date")).where(F.col("game_day").isNotNull())
    late = late.withColumn("days_late", F.datediff(utc_date("loaded_at"), F.col("game_day")).cast("int"))
    return late.where(F.col("days_late") > F.lit(days)).select(*RECORD_KEY, "game_day", "days_late")


def append_late_arrivals(
    spark: SparkSession, source: str, out: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append late rows to the Parquet table ``out`` (exactly once)."""
    stream = late_arrivals_stream(shot_stream(spark, source))
    return run_available(stream.writeStream.format("parquet").outputMode("append"), checkpoint, out, every)


def late_record_counts(late: DataFrame) -> DataFrame:
    """The table of late rows with one row per record and ``n_rows``, how often it arrived."""
    return late.groupBy(*late.columns).agg(F.count(F.lit(1)).alias("n_rows"))


def daily_outcomes_stream(shots: DataFrame, window_days: int = 7) -> DataFrame:
    """Attempts and makes per game day from rows landing within ``window_days`` full days.

    A row counts when loaded_at is before 00:00 UTC of game day + window_days + 1. Its own
    loaded_at decides, whatever arrived before it, so the order of arrival does not matter.
    The state is one small row per game day.
    """
    counted = (
        with_labels(shots)
        .withColumn("game_day", game_day("game_date"))
        .where(F.col("game_day").isNotNull())
        .where(F.unix_micros(F.col("loaded_at")) < utc_day_start_micros("game_day", window_days + 1))
    )
    return counted.groupBy("game_day").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("shot_outcome") == 1).alias("makes")
    )


def closed_days(daily: DataFrame, loaded_until: Column, window_days: int = 7) -> DataFrame:
    """The days of a running daily table that are final once all loads before ``loaded_until`` are in."""
    return daily.where(utc_day_start_micros("game_day", window_days + 1) <= F.unix_micros(loaded_until))


DAILY_COUNTS = "game_day date, attempts bigint, makes bigint"


def published_days(spark: SparkSession, out: str) -> DataFrame:
    """The final counts published so far; the table is made if there is none yet."""
    spark.createDataFrame([], DAILY_COUNTS).write.mode("append").parquet(out)
    return spark.read.schema(DAILY_COUNTS).parquet(out)


def publish_closed_days(spark: SparkSession, log: str, out: str, loaded_until: datetime | None = None, window_days: int = 7) -> None:
    """Append to ``out`` the final counts of all days that closed since the last call, each day once.

    ``log`` is the change log of :func:`daily_outcomes_stream`. The caller vouches that all rows loaded
    before ``loaded_until`` are in it; None stands for all rows that will ever come. What is published
    never changes, and a call after a stop publishes only what is missing: the few new rows are one
    file, which appears as a whole or not at all.
    """
    daily = read_latest(spark, log, ["game_day"], ["game_day", "attempts", "makes"])
    closed = daily if loaded_until is None else closed_days(daily, F.lit(loaded_until), window_days)
    new = closed.join(published_days(spark, out).select("game_day"), "game_day", "left_anti")
    new.coalesce(1).write.mode("append").parquet(out)


# ---- curation ------------------------------------------------------------------


def curate_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Add each arriving batch to the curated table; newer loaded_at wins.

    A replayed batch replaces its own part of the table, which leaves the result unchanged.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, table, f"stream-{batch_id}")

    stream = shot_stream(spark, source, files_per_batch)
    return run_available(stream.writeStream.foreachBatch(upsert), checkpoint, every=every)


# ---- season files ----------------------------------------------------------------


def ingest_season_files(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Parse season CSV files as they land and append them to a table partitioned by season.

    Files arrive whole; each micro-batch is parsed with the batch parser. Valid rows go
    to ``table`` partitioned by season and micro-batch, bad lines with their reasons to
    ``quarantine``; both use dynamic partition overwrite, so a replayed micro-batch
    replaces its own partitions and no file is loaded twice.
    """
    lines = stream_raw_lines(spark, landing, files_per_batch)

    def load(batch: DataFrame, batch_id: int) -> None:
        valid, bad = parse_season_lines(number_lines(batch))
        write_season_table(valid.withColumn(INGEST_BATCH, F.lit(batch_id)), table, (INGEST_BATCH,))
        (
            bad.withColumn(INGEST_BATCH, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(INGEST_BATCH)
            .parquet(quarantine)
        )

    return run_available(lines.writeStream.foreachBatch(load), checkpoint, every=every)
