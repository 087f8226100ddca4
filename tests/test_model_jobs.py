"""The registered model jobs with few trees: keys, labels and counts by hand, and later data that must change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridform import queries
from gridform.operators import dataset as ds
from gridform.operators import form
from gridform.plans import upcoming
from gridform.plans.entries import ENTRY_KEY, entries_from_tables
from gridform.session import reliable_checkpoint
from gridform.sources.tables import Tables


@pytest.fixture(scope="module")
def entries(spark, sf01):
    return reliable_checkpoint(entries_from_tables(spark, sf01))


@pytest.fixture(scope="module")
def test_rows(entries):
    return {tuple(r[:2]): r for r in ds.chronological_order(entries).where("row_idx >= 900").select(*ENTRY_KEY, "finish_position", "driver").collect()}


# ---------------------------------------------------------------- upcoming races


def as_upcoming(entries, event: int):
    """A past race as a grid table: what was known before its start."""
    return entries.where(F.col("event_id") == event).select(
        "event_id", F.col("driver_number").alias("driver_id"), F.col("grid_position").cast("double"),
        (F.col("qualifying_ms") / 1000).alias("qualifying_time"), "race_id", "circuit_name",
    )


def features(rows, car: str) -> dict:
    return {(r.event_id, r[car]): [None if r[c] is None else pytest.approx(r[c]) for c in ds.MODEL_INPUTS] for r in rows.collect()}


def test_past_race_as_upcoming_gets_its_training_features(spark, sf01, entries):
    t = Tables(spark, sf01)
    latest = [r.event_id for r in entries.select("event_id", "season", "round_no").distinct().orderBy(F.desc("season"), F.desc("round_no")).limit(30).collect()]
    vocabulary = spark.createDataFrame([], "circuit_name STRING, circuit_slot INT")
    trained = features(form.leak_free_features(entries), "driver_number")
    # The team of the qualifying feed, spelled as the results spell it.
    quali = t.quali_results.drop("team_id", "team_name").join(t.race_results.select("event_id", "driver_number", "team_id", "team_name").distinct(), ENTRY_KEY)
    for event in (latest[0], latest[11], latest[29]):
        before = entries.where(F.col("event_id") != event)
        rows = upcoming.leak_free_entrants(as_upcoming(entries, event), t.race_calendar, quali, before, vocabulary)
        served = features(rows, "driver_id")
        assert served == {key: values for key, values in trained.items() if key[0] == event} and served


def test_upcoming_races_do_not_count_for_each_other(spark, sf01, entries):
    t = Tables(spark, sf01)
    last, previous = [r.event_id for r in entries.select("event_id", "season", "round_no").distinct().orderBy(F.desc("season"), F.desc("round_no")).limit(2).collect()]
    before = entries.where(~F.col("event_id").isin(last, previous))
    vocabulary = spark.createDataFrame([], "circuit_name STRING, circuit_slot INT")

    def served(*events):
        grid = as_upcoming(entries, events[0])
        for event in events[1:]:
            grid = grid.unionByName(as_upcoming(entries, event))
        return features(upcoming.leak_free_entrants(grid, t.race_calendar, t.quali_results, before, vocabulary), "driver_id")

    assert served(last, previous) == served(last) | served(previous)


# ---------------------------------------------------------------- season backtest
