"""What a season looks like race by race: championship standings, driver ratings, race pace and feed coverage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.functions import best_time, car_number
from gridform.operators.feeds import parse_session_times
from gridform.operators.form import RACE_ORDER

#: Driver code that fill-in cars share.
FILL_IN = "AI"
CHAMPIONSHIP = ["series_id", "season"]
LAST_PLACE = 2**31 - 1
#: Races whose laps one task reads together.
RACES_PER_TASK = 250


def championship_standings(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """The drivers' championship after every race: points, wins and standing of all drivers seen so far.

    Equal points are settled by the number of first places, then second places
    and so on. Sorted places with a last place at the end compare just like
    that. Drivers still equal share a standing and the next one skips. Fill-in
    cars take no part, as their numbers change hands.

    A driver missing from a race keeps the points of the last one. So each driver
    gets a row for every race from the first one on, which is as large as the
    result. A championship's races bound the windows.
    """
    races = calendar.where(~F.col("is_testing")).select("event_id", *CHAMPIONSHIP, "round_no")
    driven = (
        results.where(F.col("abbreviation") != FILL_IN)
        .groupBy("event_id", car_number("driver_number").alias("driver_number"))
        .agg(F.max("position").cast("int").alias("place"), F.max(F.nanvl("points", F.lit(None).cast("double"))).alias("points"))
        .join(races, "event_id")
    )
    held = driven.select("event_id", *CHAMPIONSHIP, "round_no").distinct()
    when = F.struct("round_no", "event_id")
    debuts = driven.groupBy(*CHAMPIONSHIP, "driver_number").agg(F.min(when).alias("debut"))
    rows = held.join(debuts, CHAMPIONSHIP).where(when >= F.col("debut")).drop("debut")
    so_far = Window.partitionBy(*CHAMPIONSHIP, "driver_number").orderBy("round_no", "event_id")
    totals = (
        rows.join(driven.select("event_id", "driver_number", "place", "points"), ["event_id", "driver_number"], "left")
        .withColumn("points", F.round(F.sum(F.coalesce("points", F.lit(0.0))).over(so_far), 3) + F.lit(0.0))
        .withColumn("places", F.array_sort(F.collect_list("place").over(so_far)))
    )
    table = Window.partitionBy("event_id").orderBy(F.desc("points"), F.concat("places", F.array(F.lit(LAST_PLACE))))
    return totals.select(
        "event_id",
        "driver_number",
        "points",
        F.size(F.filter("places", lambda p: p == 1)).alias("wins"),
        F.rank().over(table).alias("standing"),
    )


def rating_changes(ratings: np.ndarray, places: np.ndarray, weight: float = 32.0) -> np.ndarray:
    """What one race does to the ratings of its cars; a car without a place (NaN) keeps its rating."""
    placed = np.flatnonzero(~np.isnan(places))
    change = np.zeros(len(ratings))
    if len(placed) > 1:
        own, place = ratings[placed], places[placed]
        expected = 1 / (1 + 10 ** ((own[None, :] - own[:, None]) / 400))
        score = np.where(place[:, None] < place[None, :], 1.0, np.where(place[:, None] == place[None, :], 0.5, 0.0))
        change[placed] = weight / (len(placed) - 1) * (score - expected).sum(axis=1)
    return change


def driver_ratings(entries: DataFrame, start: float = 1500.0) -> DataFrame:
    """Each driver's rating before and after every race, by whom they beat (Elo, all cars of a race against each other).

    A rating depends on all earlier races of the series, so a series is read in
    order by one task. It streams: only the drivers' present ratings and the race
    at hand are in memory, however long a series is.
    """
    rows = (
        entries.where(~F.col("driver").eqNullSafe(FILL_IN))
        .select("series_id", *RACE_ORDER, "driver_number", F.col("finish_position").cast("double").alias("place"))
        .repartition("series_id")
        .sortWithinPartitions("series_id", *RACE_ORDER, "driver_number")
    )

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        series, ratings = None, {}
        for race in whole_races(batches):
            if race["series_id"].iloc[0] != series:
                series, ratings = race["series_id"].iloc[0], {}
            cars = race["driver_number"].tolist()
            before = np.array([ratings.get(c, start) for c in cars])
            after = before + rating_changes(before, race["place"].to_numpy(dtype=np.float64))
            ratings.update(zip(cars, after.tolist(), strict=True))
            yield pd.DataFrame({"event_id": race["event_id"], "driver_number": cars, "rating_before": before, "rating_after": after})

    return rows.mapInPandas(rate, "event_id BIGINT, driver_number BIGINT, rating_before DOUBLE, rating_after DOUBLE")


def whole_races(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Races one by one from sorted batches, put together where a batch ends within one."""
    open_race = None
    for batch in batches:
        if open_race is not None:
            batch = pd.concat([open_race, batch], ignore_index=True)
        races = [race for _, race in batch.groupby("event_id", sort=False)]
        yield from races[:-1]
        open_race = races[-1] if races else None
    if open_race is not None:
        yield open_race


def race_pace(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Median lap of each car over its undisturbed laps, and its median gap to the field on the same lap.

    A lap counts if it has a time, doesn't touch the pit lane and saw no flag. All
    steps work within a race, so laps are shuffled once, by race. A race has few
    laps, so a fixed number of races a task bounds its memory, however many there are.
    """
    races = calendar.where(~F.col("is_testing")).select("event_id")
    tasks = races.count() // RACES_PER_TASK + 1
    clean = (
        laps.where(
            F.col("lap_time_ms").isNotNull() & F.col("pit_in_time_ms").isNull() & F.col("pit_out_time_ms").isNull()
            & (F.col("track_status") == "1")
        )
        .select("event_id", car_number("driver_number").alias("driver_number"), "lap_number", "lap_time_ms")
        .join(races, "event_id", "left_semi")
        .repartition(tasks, "event_id")
        .distinct()
    )
    field = F.median("lap_time_ms").over(Window.partitionBy("event_id", "lap_number"))
    return (
        clean.withColumn("gap", F.col("lap_time_ms") - field)
        .groupBy("event_id", "driver_number")
        .agg(F.count("*").alias("clean_laps"), F.median("lap_time_ms").alias("median_ms"), (F.median("gap") + F.lit(0.0)).alias("gap_ms"))
    )


def feed_coverage(calendar: DataFrame, quali: DataFrame, results: DataFrame, laps: DataFrame) -> DataFrame:
    """For every race in any feed: whether the entries keep it, and how many of its cars each feed lacks.

    Each feed is reduced to its cars before the shuffle, so laps weigh no more than results.
    """
    timed = best_time("q1_ms", "q2_ms", "q3_ms").isNotNull()
    feeds = {"result": results, "qualifying": parse_session_times(quali).withColumn("time", timed), "laps": laps}
    seen = calendar.select("event_id")
    for name, feed in feeds.items():
        flags = [F.lit(True).alias(name), *(["time"] if name == "qualifying" else [])]
        own = feed.select("event_id", car_number("driver_number").alias("car"), *flags)
        seen = seen.unionByName(own, allowMissingColumns=True)
    flags = [*feeds, "time"]
    cars = seen.groupBy("event_id", "car").agg(*[F.coalesce(F.max(f), F.lit(False)).alias(f) for f in flags])
    known = F.col("car").isNotNull()
    counts = cars.groupBy("event_id").agg(
        F.count("car").alias("cars"),
        *[F.count_if(known & ~F.col(f)).alias(f"without_{f}") for f in feeds],
        F.count_if(known & F.col("qualifying") & ~F.col("time")).alias("without_time"),
        *[F.max(f).alias(f"has_{f}") for f in feeds],
    )
    about = calendar.select("event_id", "season", "is_testing")
    outcome = (
        F.when(F.col("is_testing").isNull(), "not in calendar")
        .when(~F.col("has_result") & ~F.col("has_qualifying"), "no sessions")
        .when(~F.col("has_result"), "no results")
        .when(~F.col("has_qualifying"), "no qualifying")
        .otherwise("kept")
    )
    return counts.join(about, "event_id", "left").where("is_testing IS NOT TRUE").select(
        "event_id", "season", outcome.alias("outcome"), "cars", "without_result", "without_qualifying", "without_laps", "without_time"
    )
