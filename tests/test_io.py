"""Sinks and sources: CSV round trip, partitioned stores and in-place season rebuilds."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from gridform.plans import entries as entries_plan
from gridform.sources.tables import ENTRIES, csv_scan, csv_sink


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="gridform-io-"), name)


def test_csv_round_trip_keeps_text_and_nulls(spark):
    base = ["event_id", "series_id", "season", "round_no", "race_id"]
    rows = [
        # Made-up awkward text for the test: commas, quotes, padding, accents, empty text, line breaks.
        (1, 1, 2024, 1, "2024_1", "Grand, Prix", 7, "A", 'Team "Q"', "T", "Finished ", 1, 2, 85432, 90000, -12.5),
        (2, 1, 2024, 2, "2024_2", " Hãlo Park ", 8, "AI", "", "", None, None, None, None, None, None),
        (3, 1, 2024, 3, "2024_3", "Line\nbreak", 9, "B", "X", "X", "Retired – long text, with comma", 3, 1, 1, 2, 0.001),
    ]
    df = spark.createDataFrame(rows, ENTRIES)
    path = fresh("entries-csv")
    csv_sink(df, path)
    csv_sink(df, path)  # a second run replaces the folder
    back = csv_scan(spark, path, ENTRIES)
    assert sorted(back.collect()) == sorted(df.collect())
    header = [f for f in os.listdir(path) if f.endswith(".csv")]
    first = open(os.path.join(path, header[0]), encoding="utf-8").readline().strip()
    assert first.replace('"', "").split(",")[: len(base)] == base


def test_rebuild_seasons_is_idempotent(spark, sf01):
    path = fresh("entries")
    full = entries_plan.entries_from_tables(spark, sf01)
    entries_plan.store_entries(full, path)
    want = sorted(full.collect())
    once = sorted(entries_plan.rebuild_seasons(spark, sf01, path, 2022, 2025).collect())
    twice = entries_plan.rebuild_seasons(spark, sf01, path, 2022, 2025)
    assert once == want
    assert sorted(twice.collect()) == want
    seasons = {r.season for r in twice.select("season").distinct().collect()}
    assert seasons == {r.season for r in full.select("season").distinct().collect()}


def test_rebuild_leaves_other_seasons_alone(spark, sf01):
    path = fresh("entries")
    full = entries_plan.entries_from_tables(spark, sf01)
    # An older copy of season 2019 that a rebuild of 2022-2025 must not touch.
    marked = full.withColumn(
        "status", F.when(F.col("season") == 2019, F.lit("kept")).otherwise(F.col("status"))
    )
    entries_plan.store_entries(marked, path)
    after = entries_plan.rebuild_seasons(spark, sf01, path, 2022, 2025)
    old = after.where("season = 2019")
    assert old.count() == full.where("season = 2019").count()
    assert {r.status for r in old.select("status").distinct().collect()} <= {"kept"}


def test_sessions_are_cut_down_before_their_shuffle(spark, odd):
    """Above each session's scan, the join to the calendar comes before any aggregation, and one shuffle follows."""
    execution = entries_plan.entries_from_tables(spark, odd)._jdf.queryExecution()
    lines = execution.executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*")) for line in lines]
    for column in ("lap_time_ms", "status", "q1"):
        at = next(i for i, line in enumerate(lines) if "FileScan" in line and f"{column}#" in line)
        above, level = [], depth[at]
        for i in range(at, -1, -1):
            if depth[i] < level:
                above.append(lines[i])
                level = depth[i]
        first = {name: next(i for i, line in enumerate(above) if name in line) for name in ("LeftSemi", "Aggregate", "Exchange hash")}
        assert first["LeftSemi"] < min(first["Aggregate"], first["Exchange hash"])
        assert sum("Exchange hash" in line for line in above) == 1
