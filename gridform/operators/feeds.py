"""Operators over the raw timing feeds: normalise, aggregate laps, join, number teams.

Feed rows arrive with exact repeats. Rows equal in event and car are copies, so
one shuffle on that key removes them and prepares the joins between sessions.
Lap rows are never deduplicated: their aggregates (minimums) do not change
under repeats, so laps are aggregated straight to one row per car and event
before anything joins them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.functions import best_time, car_number, duration_ms, duration_seconds, race_id
from gridform.operators.ordering import ordinals

CAR_KEY = ["event_id", "driver_number"]


def distinct_cars(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct feed rows over ``columns`` (one row per car and event, as repeats are copies), with ``driver_id``.

    Rows are dealt by event and car, which serves the removal of repeats and any
    later join of sessions on that key.
    """
    named = feed.select(*columns, car_number("driver_number").alias("driver_id"))
    return named.repartition("event_id", "driver_id").distinct()


def parse_session_times(quali: DataFrame) -> DataFrame:
    """q1_ms, q2_ms, q3_ms from the duration text of each qualifying part."""
    return quali.select(
        "*",
        duration_ms("q1").alias("q1_ms"),
        duration_ms("q2").alias("q2_ms"),
        duration_ms("q3").alias("q3_ms"),
    )


def normalize_qualifying(quali: DataFrame) -> DataFrame:
    """The qualifying table: renamed feed columns, session times in ms and the best time."""
    cols = ["event_id", "driver_number", "abbreviation", "team_name", "team_id", "position", "q1", "q2", "q3"]
    q = parse_session_times(distinct_cars(quali, cols))
    return q.select(
        "event_id",
        "driver_id",
        F.col("abbreviation").alias("driver"),
        F.col("team_name").alias("constructor"),
        F.col("team_id").alias("constructor_id"),
        F.col("position").cast("int").alias("grid_position"),
        "q1_ms",
        "q2_ms",
        "q3_ms",
        best_time("q1_ms", "q2_ms", "q3_ms").alias("qualifying_ms"),
    )


def normalize_results(results: DataFrame) -> DataFrame:
    """The results table: renamed feed columns, finishing position as INT, status as given."""
    cols = ["event_id", "driver_number", "abbreviation", "team_name", "team_id", "position", "status"]
    return distinct_cars(results, cols).select(
        "event_id",
        "driver_id",
        F.col("abbreviation").alias("driver"),
        F.col("team_name").alias("constructor"),
        F.col("team_id").alias("constructor_id"),
        F.col("position").cast("int").alias("finish_position"),
        "status",
    )


def stamp_event(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add season, round, circuit name (the event name as given) and race id by event_id.

    The calendar grows with the data, so no broadcast is forced: adaptive
    execution turns the join into a broadcast when the calendar side is small.
    """
    events = calendar.select(
        "event_id",
        "season",
        "round_no",
        F.col("event_name").alias("circuit_name"),
        race_id().alias("race_id"),
    )
    return rows.join(events, "event_id")


def conform_columns(table: DataFrame, required: Sequence[str]) -> DataFrame:
    """Trim header names and reject input that lacks a required column.

    Raises ``ValueError`` naming every missing column; nothing is computed or written.
    """
    trimmed = [c.strip() for c in table.columns]
    missing = [c for c in required if c not in trimmed]
    if missing:
        raise ValueError(f"input lacks required column(s): {', '.join(missing)}")
    return table.toDF(*trimmed)


def pit_laps(laps: DataFrame) -> DataFrame:
    """Distinct lap rows that carry both a pit-in and a pit-out time."""
    return (
        laps.where(F.col("pit_in_time_ms").isNotNull() & F.col("pit_out_time_ms").isNotNull())
        .select(
            "event_id",
            car_number("driver_number").alias("driver_number"),
            "lap_number",
            "pit_in_time_ms",
            "pit_out_time_ms",
        )
        .distinct()
    )


def pit_stops(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Time each car spent in the pit lane at each stop of a race, in seconds.

    A stop begins on the lap that enters the pits and ends on the car's next lap.
    Without a pit-out time there, as when a car retires in the pits, its time is
    null and the stop still counts. Only laps that touch the pit lane leave the
    scan; they are dealt by car and race once, for both the removal of repeats
    and the pairing.
    """
    races = calendar.where(~F.col("is_testing")).select("event_id")
    touched = (
        laps.where(F.col("pit_in_time_ms").isNotNull() | F.col("pit_out_time_ms").isNotNull())
        .select("event_id", car_number("driver_number").alias("driver_number"), "lap_number", "pit_in_time_ms", "pit_out_time_ms")
        .join(races, "event_id", "left_semi")
        .repartition(*CAR_KEY)
        .groupBy(*CAR_KEY, "lap_number")
        .agg(F.max("pit_in_time_ms").alias("_in"), F.max("pit_out_time_ms").alias("_out"))
    )
    by_lap = Window.partitionBy(*CAR_KEY).orderBy("lap_number")
    follows = F.lead("lap_number").over(by_lap) == F.col("lap_number") + 1
    return (
        touched.withColumn("_left", F.when(follows, F.lead("_out").over(by_lap)))
        .where(F.col("_in").isNotNull())
        .select(
            *CAR_KEY,
            F.row_number().over(by_lap).cast("int").alias("stop_no"),
            "lap_number",
            duration_seconds(F.col("_left") - F.col("_in")).alias("pit_lane_seconds"),
        )
    )


def lap_stats(laps: DataFrame) -> DataFrame:
    """Fastest lap and minimum pit duration per car and event, in one aggregation.

    ``fastest_lap_ms`` is the minimum non-null lap time. ``pit_stop_duration``
    is the minimum of pit-out minus pit-in on the same lap row, in seconds,
    over laps with both set; the two times on one row belong to different
    stops, so the value is usually negative and is kept as it is.
    """
    both = F.col("pit_in_time_ms").isNotNull() & F.col("pit_out_time_ms").isNotNull()
    return laps.groupBy("event_id", car_number("driver_number").alias("driver_number")).agg(
        F.min("lap_time_ms").alias("fastest_lap_ms"),
        duration_seconds(F.min(F.when(both, F.col("pit_out_time_ms") - F.col("pit_in_time_ms")))).alias(
            "pit_stop_duration"
        ),
        F.max(both.cast("int")).alias("_has_pit"),
    )


def fastest_lap(laps: DataFrame) -> DataFrame:
    """Fastest lap time of each car in each event (null if all its laps are untimed)."""
    return lap_stats(laps).select("event_id", "driver_number", "fastest_lap_ms")


def min_pit_duration(laps: DataFrame) -> DataFrame:
    """Minimum pit-out minus pit-in on one lap row, in seconds, for cars with such a row."""
    return (
        lap_stats(laps)
        .where(F.col("_has_pit") == 1)
        .select("event_id", "driver_number", "pit_stop_duration")
    )


def complete_events(calendar: DataFrame, results: DataFrame, quali: DataFrame) -> DataFrame:
    """Non-test calendar events that have both race results and qualifying results.

    The session sides are first reduced to their distinct event ids (a partial
    aggregation), so the semi joins only move one row per event.
    """
    with_results = results.select("event_id").distinct()
    with_quali = quali.select("event_id").distinct()
    return (
        calendar.where(~F.col("is_testing"))
        .join(with_results, "event_id", "left_semi")
        .join(with_quali, "event_id", "left_semi")
    )


def join_qualifying(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Left-join grid position and best qualifying time onto results, by car within a race.

    Matching is by car number, never by driver code: fill-in cars share one code.
    """
    q = qualifying.select("event_id", "driver_id", "grid_position", "qualifying_ms")
    return results.join(q, ["event_id", "driver_id"], "left")


def join_lap_stats(results: DataFrame, stats: DataFrame) -> DataFrame:
    """Left-join each car's fastest lap and minimum pit duration; no lap data gives nulls."""
    s = stats.select(
        "event_id",
        F.col("driver_number").alias("driver_id"),
        "fastest_lap_ms",
        "pit_stop_duration",
    )
    return results.join(s, ["event_id", "driver_id"], "left")


def team_code_global(results: DataFrame, team_col: str = "team_name") -> DataFrame:
    """Number the distinct team names 1, 2, ... in code-point order, as a stable team code.

    The distinct names are numbered with a distributed ordinal (range
    partitioning), not a window without partitions. A null name gets 0.
    """
    names = results.select(F.col(team_col).alias("team_name")).distinct()
    known = ordinals(names.where(F.col("team_name").isNotNull()), ["team_name"], name="_pos")
    coded = known.select("team_name", (F.col("_pos") + 1).cast("int").alias("constructor_id"))
    unknown = names.where(F.col("team_name").isNull()).select(
        "team_name", F.lit(0).cast("int").alias("constructor_id")
    )
    return coded.unionByName(unknown)


def team_code_per_race(results: DataFrame, team_col: str = "team_name") -> DataFrame:
    """Number the teams of each race 1, 2, ... by their best finishing position.

    Teams without a position come last; ties go by name in code-point order.
    A null team gets 0. One partial aggregation, then a window within each race.
    """
    teams = results.groupBy("event_id", F.col(team_col).alias("team_name")).agg(
        F.min("position").alias("_best")
    )
    w = Window.partitionBy("event_id").orderBy(F.asc_nulls_last("_best"), "team_name")
    named = teams.where(F.col("team_name").isNotNull())
    coded = named.select("event_id", "team_name", F.row_number().over(w).cast("int").alias("constructor_id"))
    unknown = teams.where(F.col("team_name").isNull()).select(
        "event_id", "team_name", F.lit(0).cast("int").alias("constructor_id")
    )
    return coded.unionByName(unknown)

