"""Readers for the shot study's Parquet tables.

Every reader takes the folder that holds the tables; nothing is cached or collected,
so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHOTS = "shot_attempts"
SEASON_LINES = "season_file_lines"
ROSTER = "allstar_roster"
SELECTIONS = "allstar_selections"
TEAMS = "teams"

# The delivered shot record, in table order. The first 26 fields are the season
# file columns; game_event_id and loaded_at come from the delivery system.
SHOT_SCHEMA = T.StructType(
    [
        T.StructField("season_1", T.IntegerType()),
        T.StructField("season_2", T.StringType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("position_group", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("game_date", T.StringType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("shot_made", T.BooleanType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("shot_type", T.StringType()),
        T.StructField("basic_zone", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("zone_abb", T.StringType()),
        T.StructField("zone_range", T.StringType()),
        T.StructField("loc_x", T.DoubleType()),
        T.StructField("loc_y", T.DoubleType()),
        T.StructField("shot_distance", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("mins_left", T.IntegerType()),
        T.StructField("secs_left", T.IntegerType()),
        T.StructField("game_event_id", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
SHOT_COLUMNS = [f.name for f in SHOT_SCHEMA.fields]

# A shot is identified by these two columns; a delivered version adds loaded_at.
SHOT_KEY = ["game_id", "game_event_id"]
RECORD_KEY = ["game_id", "game_event_id", "loaded_at"]

ROSTER_SCHEMA = T.StructType(
    [T.StructField("player", T.StringType()), T.StructField("year", T.IntegerType())]
)

SELECTION_SCHEMA = T.StructType(
    [T.StructField("player_id", T.LongType()), T.StructField("year", T.IntegerType())]
)

TEAM_SCHEMA = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("conference", T.StringType()),
    ]
)

SEASON_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``, with ``schema`` when it is known.

    A declared schema fixes the expected input types and spares the job that would read file
    footers to infer it.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHOTS, SHOT_SCHEMA)


def read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ROSTER, ROSTER_SCHEMA)


def read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SELECTIONS, SELECTION_SCHEMA)


def read_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEAMS, TEAM_SCHEMA)


def read_season_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SEASON_LINES, SEASON_LINE_SCHEMA)
