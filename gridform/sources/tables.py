"""Declared schemas of the landed timing tables, and readers and writers for them.

Every input is read with a declared ``StructType`` so that no job depends on
schema inference, and a Parquet scan can prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RACE_CALENDAR = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("series_name", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round_no", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_format", T.StringType()),
        T.StructField("is_testing", T.BooleanType()),
        T.StructField("event_start", T.TimestampType()),
    ]
)

QUALI_RESULTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("driver_number", T.StringType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("position", T.DoubleType()),
        T.StructField("q1", T.StringType()),
        T.StructField("q2", T.StringType()),
        T.StructField("q3", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

RACE_RESULTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("driver_number", T.StringType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("position", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("points", T.DoubleType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

LAP_TIMES = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("driver_number", T.StringType()),
        T.StructField("driver", T.StringType()),
        T.StructField("lap_number", T.IntegerType()),
        T.StructField("lap_time_ms", T.LongType()),
        T.StructField("sector_1_ms", T.LongType()),
        T.StructField("sector_2_ms", T.LongType()),
        T.StructField("sector_3_ms", T.LongType()),
        T.StructField("pit_in_time_ms", T.LongType()),
        T.StructField("pit_out_time_ms", T.LongType()),
        T.StructField("session_time_ms", T.LongType()),
        T.StructField("compound", T.StringType()),
        T.StructField("tyre_life", T.IntegerType()),
        T.StructField("stint", T.IntegerType()),
        T.StructField("track_status", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

UPCOMING_GRID = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("grid_position", T.DoubleType()),
        T.StructField("qualifying_time", T.DoubleType()),
        T.StructField("race_id", T.StringType()),
        T.StructField("circuit_name", T.StringType()),
    ]
)

CAR_ROSTER = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("car_number", T.LongType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("nationality", T.StringType()),
    ]
)

SCHEMAS = {
    "race_calendar": RACE_CALENDAR,
    "quali_results": QUALI_RESULTS,
    "race_results": RACE_RESULTS,
    "lap_times": LAP_TIMES,
    "upcoming_grid": UPCOMING_GRID,
    "car_roster": CAR_ROSTER,
}

# Schema of the stored entries table: one row per car per race.
ENTRIES = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round_no", T.IntegerType()),
        T.StructField("race_id", T.StringType()),
        T.StructField("circuit_name", T.StringType()),
        T.StructField("driver_number", T.LongType()),
        T.StructField("driver", T.StringType()),
        T.StructField("constructor", T.StringType()),
        T.StructField("team_key", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("finish_position", T.IntegerType()),
        T.StructField("grid_position", T.IntegerType()),
        T.StructField("qualifying_ms", T.LongType()),
        T.StructField("fastest_lap_ms", T.LongType()),
        T.StructField("pit_stop_duration", T.DoubleType()),
    ]
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table (``<tables_dir>/<name>.parquet``) with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the landed tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


# Marker written for a null cell, so that empty text and null stay distinct.
CSV_NULL = "\\N"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, null_value: str = CSV_NULL) -> DataFrame:
    """Read headered CSV with a declared schema; ``null_value`` cells are nulls."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", null_value)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def csv_sink(df: DataFrame, path: str, null_value: str = CSV_NULL) -> None:
    """Overwrite ``path`` with headered CSV and no row index.

    Text is always quoted so that leading or trailing spaces, commas, quotes
    and line breaks survive the round trip; nulls are written as
    ``null_value`` and empty text as a quoted empty string.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def season_scan(
    calendar: DataFrame, first_season: int = 2022, last_season: int = 2025
) -> DataFrame:
    """Calendar events of an inclusive season range, tests excluded.

    Written as a plain filter so that it reaches the Parquet scan as
    pushed-down predicates.
    """
    return calendar.where(
        F.col("season").between(first_season, last_season) & ~F.col("is_testing")
    )
