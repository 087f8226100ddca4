"""Build the entries table: one row per car per race, from calendar, sessions and laps.

Plan shape: the session tables are first cut down to the races wanted, by a semi
join to the calendar that Spark broadcasts while the calendar is small. Laps, the
largest input, are then aggregated to one row per event and car. Results and
qualifying are shuffled once on that key, which serves the removal of repeats and
the joins between the three.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.functions import race_id
from gridform.operators.feeds import (
    complete_events,
    lap_stats,
    normalize_qualifying,
    normalize_results,
)
from gridform.sources.tables import ENTRIES, Tables, csv_scan, csv_sink

ENTRY_KEY = ["event_id", "driver_number"]


def race_dimension(calendar: DataFrame, results: DataFrame, quali: DataFrame) -> DataFrame:
    """Complete non-test events with their series, season, round, race id and circuit."""
    return complete_events(calendar, results, quali).select(
        "event_id",
        "series_id",
        "season",
        "round_no",
        race_id().alias("race_id"),
        F.col("event_name").alias("circuit_name"),
    )


def sessions_of(events: DataFrame, session: DataFrame) -> DataFrame:
    """The rows of a session table that belong to ``events``."""
    return session.join(events.select("event_id"), "event_id", "left_semi")


def assemble_entries(
    calendar: DataFrame, quali: DataFrame, results: DataFrame, laps: DataFrame
) -> DataFrame:
    """One row per race and car number of the race results, with qualifying and lap data.

    Races are non-test events with at least one result and one qualifying
    row. Cars are matched by event and car number, never by driver code.
    ``team_key`` is the feed's team id, or the team name where it is null.
    """
    events = calendar.where(~F.col("is_testing"))
    return join_sessions(
        events, sessions_of(events, quali), sessions_of(events, results), lap_stats(sessions_of(events, laps))
    )


def join_sessions(calendar: DataFrame, quali: DataFrame, results: DataFrame, stats: DataFrame) -> DataFrame:
    """Entries from the sessions of the calendar's events, with laps already reduced to one row per car and event."""
    res = normalize_results(results)
    q = normalize_qualifying(quali).select("event_id", "driver_id", "grid_position", "qualifying_ms")
    stats = stats.select(
        "event_id",
        F.col("driver_number").alias("driver_id"),
        "fastest_lap_ms",
        "pit_stop_duration",
    )
    cars = res.join(q, ["event_id", "driver_id"], "left").join(stats, ["event_id", "driver_id"], "left")
    races = race_dimension(calendar, results, quali)
    return cars.join(races, "event_id").select(
        "event_id",
        "series_id",
        "season",
        "round_no",
        "race_id",
        "circuit_name",
        F.col("driver_id").alias("driver_number"),
        "driver",
        "constructor",
        F.coalesce("constructor_id", "constructor").alias("team_key"),
        "status",
        "finish_position",
        "grid_position",
        "qualifying_ms",
        "fastest_lap_ms",
        "pit_stop_duration",
    )


def entries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``assemble_entries`` over the landed tables of one folder."""
    t = Tables(spark, tables_dir)
    return assemble_entries(t.race_calendar, t.quali_results, t.race_results, t.lap_times)


def store_entries(entries: DataFrame, path: str) -> None:
    """Write the entries table as Parquet partitioned by season, replacing what was there."""
    entries.write.mode("overwrite").partitionBy("season").parquet(path)


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored entries table with its declared schema."""
    return spark.read.schema(ENTRIES).parquet(path).select(*ENTRIES.fieldNames())


def replace_seasons(fresh: DataFrame, path: str, seasons: Collection[int]) -> None:
    """Replace the stored parts of ``seasons`` by the rows of ``fresh``, which has no other seasons.

    Seasons with rows are staged and swapped in at commit, so a run that stops
    leaves them as they were. A stored season that has no rows any more is then
    overwritten with an empty part.
    """
    filled = {r["season"] for r in fresh.select("season").distinct().collect()}
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(path)
    old = read_entries(fresh.sparkSession, path).where(F.col("season").isin(set(seasons) - filled))
    for row in old.select("season").distinct().collect():
        fresh.drop("season").limit(0).write.mode("overwrite").parquet(f"{path}/season={row['season']}")


def rebuild_seasons(
    spark: SparkSession,
    tables_dir: str,
    entries_path: str,
    first_season: int,
    last_season: int,
) -> DataFrame:
    """Recompute the entries of a season range, replace only those seasons, and return the stored table.

    A rerun, also after a stop, ends with the same table.
    """
    t = Tables(spark, tables_dir)
    calendar = t.race_calendar.where(F.col("season").between(first_season, last_season))
    fresh = assemble_entries(calendar, t.quali_results, t.race_results, t.lap_times)
    replace_seasons(fresh, entries_path, range(first_season, last_season + 1))
    return read_entries(spark, entries_path)


CSV_COLUMNS = [
    "event_id",
    "driver_number",
    "race_id",
    "circuit_name",
    "status",
    "finish_position",
    "grid_position",
    "qualifying_ms",
    "fastest_lap_ms",
    "pit_stop_duration",
]


def entries_csv_roundtrip(entries: DataFrame, path: str) -> DataFrame:
    """Write entries as headered CSV (replacing the folder) and read them back typed."""
    spark = entries.sparkSession
    csv_sink(entries, path)
    return csv_scan(spark, path, ENTRIES)
