"""Pit stops, drift, standings and ratings against plain Python on small made-up rows, with copies, gaps, ties and nulls."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gridform.operators import season
from gridform.operators.drift import feature_drift
from gridform.operators.feeds import pit_stops
from gridform.operators.season import championship_standings, driver_ratings

LAPS = "event_id BIGINT, driver_number STRING, driver STRING, lap_number INT, pit_in_time_ms BIGINT, pit_out_time_ms BIGINT"


def test_pit_stops_pair_laps_of_one_car(spark):
    rng = random.Random(4)
    laps = {}
    for event in (1, 2, 3):
        for car in range(1, 7):
            for lap in range(1, 15):
                if rng.random() < 0.9:
                    at = event * 10**6 + lap * 90_000
                    laps[event, car, lap] = (at if rng.random() < 0.4 else None, at - 60_000 if rng.random() < 0.4 else None)
    rows = [(e, str(c), "AI", lap, *times) for (e, c, lap), times in laps.items()]
    calendar = spark.createDataFrame([(1, False), (2, False), (3, True)], "event_id BIGINT, is_testing BOOLEAN")
    want, stops = [], {}
    for (e, c, lap), (entered, _) in sorted(laps.items()):
        if entered is not None and e != 3:
            left = laps.get((e, c, lap + 1), (None, None))[1]
            stops[e, c] = stops.get((e, c), 0) + 1
            want.append((e, c, stops[e, c], lap, None if left is None else (left - entered) / 1000))
    found = pit_stops(spark.createDataFrame(rows + rows[::3], LAPS), calendar)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 30


def largest_gap(past: list, current: list) -> float | None:
    past, current = ([round(v, 6) for v in side if v is not None] for side in (past, current))
    if not past or not current:
        return None
    return max(abs(sum(x <= v for x in past) / len(past) - sum(x <= v for x in current) / len(current)) for v in past + current)


def test_drift_equals_brute_force(spark):
    rng = random.Random(5)
    rows = [(season, rng.choice([None, 0.0, -0.0, 1.0, 1.0000000001, rng.random() + season / 3000]), rng.choice([None, season - 2020])) for season in (2020, 2021, 2023) for _ in range(60)]
    rows += [(2024, None, 3)] * 5
    found = {(r.season, r.feature): r for r in feature_drift(spark.createDataFrame(rows, "season INT, a DOUBLE, b INT"), ["a", "b"]).collect()}
    assert sorted(found) == [(s, f) for s in (2021, 2023, 2024) for f in "ab"]
    for (season, feature), r in found.items():
        at = "ab".index(feature) + 1
        past, current = [x[at] for x in rows if x[0] < season], [x[at] for x in rows if x[0] == season]
        assert r.drift == (None if largest_gap(past, current) is None else pytest.approx(largest_gap(past, current)))
        assert (r.past_missing, r.current_missing) == (pytest.approx(past.count(None) / len(past)), pytest.approx(current.count(None) / len(current)))


def test_drift_example_and_single_season(spark):
    rows = [(1, v) for v in (1.0, 2.0, 3.0, 4.0)] + [(2, 3.0), (2, 4.0), (3, 9.0)]
    table = spark.createDataFrame(rows, "season INT, a DOUBLE")
    assert {r.season: r.drift for r in feature_drift(table, ["a"]).collect()} == {2: 0.5, 3: 1.0}
    assert feature_drift(table.where("season = 1"), ["a"]).count() == 0
    assert feature_drift(table.limit(0), ["a"]).count() == 0


# ---------------------------------------------------------------- standings and ratings


RESULTS = "event_id BIGINT, driver_number STRING, abbreviation STRING, position DOUBLE, points DOUBLE"
CALENDAR = "event_id BIGINT, series_id BIGINT, season INT, round_no INT, is_testing BOOLEAN"


def test_standings_count_back_and_keep_absent_drivers(spark):
    calendar = spark.createDataFrame([(30, 1, 2025, 1, False), (10, 1, 2025, 2, False), (20, 1, 2025, 3, False), (40, 1, 2025, 0, True)], CALENDAR)
    rows = [
        (30, "1", "A", 1.0, 10.0), (30, "2", "B", 2.0, 10.0), (30, "3", "C", None, float("nan")), (30, "99", "AI", 3.0, 50.0),
        (10, "2", "B", 1.0, 5.0), (10, "1", "A", 3.0, 5.0), (10, "4", "D", 9.0, None),
        (20, "1", "A", 2.0, 0.0), (20, "4", "D", 9.0, 0.0), (40, "1", "A", 1.0, 99.0),
    ]
    found = {}
    for r in championship_standings(spark.createDataFrame(rows + rows[:3], RESULTS), calendar).collect():
        found.setdefault(r.event_id, {})[r.driver_number] = (r.points, r.wins, r.standing)
    assert found == {
        30: {1: (10.0, 1, 1), 2: (10.0, 0, 2), 3: (0.0, 0, 3)},
        10: {1: (15.0, 1, 2), 2: (15.0, 1, 1), 3: (0.0, 0, 4), 4: (0.0, 0, 3)},
        # One win and one second place each; a third place then decides.
        20: {1: (15.0, 1, 1), 2: (15.0, 1, 2), 3: (0.0, 0, 4), 4: (0.0, 0, 3)},
    }


def ratings_by_hand(entries: list[tuple]) -> dict:
    now, found = {}, {}
    for race in sorted({e[:4] for e in entries}):
        cars = [e for e in entries if e[:4] == race]
        placed = [e for e in cars if e[5] is not None]
        before = {e[4]: now.get((race[0], e[4]), 1500.0) for e in cars}
        for e in cars:
            change = 0.0
            if e in placed and len(placed) > 1:
                for other in placed:
                    if other is not e:
                        score = 1 if e[5] < other[5] else 0.5 if e[5] == other[5] else 0
                        change += 32 / (len(placed) - 1) * (score - 1 / (1 + 10 ** ((before[other[4]] - before[e[4]]) / 400)))
            now[race[0], e[4]] = before[e[4]] + change
            found[race[3], e[4]] = (pytest.approx(before[e[4]]), pytest.approx(before[e[4]] + change))
    return found


def test_ratings_equal_a_plain_loop(spark):
    rng = random.Random(6)
    entries = [
        (series, season, round_no, series * 1000 + season % 10 * 100 - round_no, car, rng.choice([None, *range(1, 9)]))
        for series in (1, 2) for season in (2024, 2025) for round_no in (1, 2, 10) for car in range(1, 8) if rng.random() < 0.8
    ]
    schema = "series_id BIGINT, season INT, round_no INT, event_id BIGINT, driver_number BIGINT, finish_position INT, driver STRING"
    table = spark.createDataFrame([(*e, "X") for e in entries] + [(1, 2024, 1, 1399, 150, 1, "AI")], schema)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)  # races that span batches
    try:
        found = {(r.event_id, r.driver_number): (r.rating_before, r.rating_after) for r in driver_ratings(table).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == ratings_by_hand(entries)
    assert driver_ratings(table.limit(0)).count() == 0


def test_race_pace_tasks_read_a_fixed_number_of_races(spark, monkeypatch):
    monkeypatch.setattr(season, "RACES_PER_TASK", 5)
    calendar = spark.range(40).select(F.col("id").alias("event_id"), F.lit(False).alias("is_testing"))
    laps = calendar.select(
        "event_id", F.lit("7").alias("driver_number"), F.lit(1).alias("lap_number"), F.lit(90_000).cast("long").alias("lap_time_ms"),
        *[F.lit(None).cast("long").alias(c) for c in ("pit_in_time_ms", "pit_out_time_ms")], F.lit("1").alias("track_status"),
    )
    pace = season.race_pace(laps, calendar)
    assert pace.rdd.getNumPartitions() == 9
    assert {tuple(r) for r in pace.collect()} == {(i, 7, 1, 90_000.0, 0.0) for i in range(40)}
