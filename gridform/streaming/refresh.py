"""Keep the stored entries current while results, qualifying and laps arrive late and in any order.

Three file sources feed one stream of session rows. Each micro-batch does two things:

1. It files its rows by season in a store beside the entries. Laps are filed as
   their minimums for each car and event, so the store stays small.
2. It rebuilds the seasons that it touched from the store, and replaces only those.

Repeated rows change neither a minimum nor a table without repeats. So a batch
that is run again after a failure, or delivered twice, leaves the same entries,
and nothing depends on which rows came first or together.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridform.operators.feeds import lap_stats
from gridform.plans.entries import join_sessions, replace_seasons
from gridform.session import checkpoint_dir
from gridform.sources.tables import LAP_TIMES, QUALI_RESULTS, RACE_RESULTS

SESSIONS = {"results": RACE_RESULTS, "quali": QUALI_RESULTS, "laps": LAP_TIMES}
LAP_STATS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("driver_number", T.LongType()),
        T.StructField("fastest_lap_ms", T.LongType()),
        T.StructField("pit_stop_duration", T.DoubleType()),
    ]
)
#: What the store keeps of each source, by season.
STORED = {
    name: T.StructType([*schema.fields, T.StructField("season", T.IntegerType())])
    for name, schema in (SESSIONS | {"laps": LAP_STATS}).items()
}


@dataclass(frozen=True)
class Landing:
    """Where the Parquet files of each session table land, directly or in subfolders."""

    results: str
    quali: str
    laps: str


def session_stream(spark: SparkSession, landing: Landing, files_per_batch: int | None = None) -> DataFrame:
    """Rows of all three sources, each as a struct in the column named for its source."""
    rows = None
    for name, schema in SESSIONS.items():
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        own = reader.parquet(getattr(landing, name)).select("event_id", F.struct("*").alias(name))
        rows = own if rows is None else rows.unionByName(own, allowMissingColumns=True)
    return rows


def create_store(spark: SparkSession, store: str) -> None:
    """Make the store's folders, so that a source which has filed nothing yet reads as empty."""
    for name, schema in STORED.items():
        spark.createDataFrame([], schema).write.mode("append").partitionBy("season").parquet(f"{store}/{name}")


def file_by_season(batch: DataFrame, calendar: DataFrame, store: str) -> list[int]:
    """Append a batch to the store and return the seasons it touches, of which there is one a year.

    Rows of tests and of events that the calendar doesn't have bear on no entry.
    """
    races = calendar.where(~F.col("is_testing")).select("event_id", "season")
    touched = batch.select("event_id").distinct().join(races, "event_id").select("season").distinct().collect()
    if touched:
        for name, schema in STORED.items():
            rows = batch.where(F.col(name).isNotNull()).select(f"{name}.*")
            filed = (lap_stats(rows) if name == "laps" else rows).join(races, "event_id")
            filed.select(*schema.names).write.mode("append").partitionBy("season").parquet(f"{store}/{name}")
    return sorted(r["season"] for r in touched)


def entries_from_store(calendar: DataFrame, store: str, seasons: list[int]) -> DataFrame:
    """Entries of some seasons from all rows filed for them; only these seasons' files are read."""
    chosen = F.col("season").isin(seasons)
    filed = {
        name: calendar.sparkSession.read.schema(schema).parquet(f"{store}/{name}").where(chosen).drop("season")
        for name, schema in STORED.items()
    }
    stats = filed["laps"].groupBy("event_id", "driver_number").agg(
        F.min("fastest_lap_ms").alias("fastest_lap_ms"), F.min("pit_stop_duration").alias("pit_stop_duration")
    )
    return join_sessions(calendar.where(chosen), filed["quali"], filed["results"], stats)


def refresh_entries(
    calendar: DataFrame,
    landing: Landing,
    entries_path: str,
    checkpoint_location: str | None = None,
    available_now: bool = True,
    interval: str = "5 minutes",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the entries at ``entries_path`` equal to a full build over all landed rows.

    A race enters the table with its first result and qualifying row; after that
    any row of the three sources updates it. With ``available_now`` the stream
    reads every file present and stops; otherwise it looks for new files every
    ``interval``. The store lies beside the entries in ``<entries_path>-sessions``.
    Started again, the stream goes on with the files it has not finished.
    Returns the running query; callers wait with ``awaitTermination``.
    """
    spark, store = calendar.sparkSession, f"{entries_path.rstrip('/')}-sessions"
    create_store(spark, store)

    def refresh(batch: DataFrame, _: int) -> None:
        seasons = file_by_season(batch, calendar, store)
        if seasons:
            replace_seasons(entries_from_store(calendar, store, seasons), entries_path, seasons)

    writer = session_stream(spark, landing, files_per_batch).writeStream.foreachBatch(refresh).option(
        "checkpointLocation", checkpoint_location or default_checkpoint_location(spark, entries_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def default_checkpoint_location(spark: SparkSession, entries_path: str) -> str:
    """A stream checkpoint folder below the shared checkpoint folder, stable per target table."""
    tag = hashlib.sha1(entries_path.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/entries-refresh-{tag}"
