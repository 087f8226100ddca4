"""The refresh stream equals a full build over whatever has landed, in any order of arrival."""

from __future__ import annotations

from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from gridform import queries
from gridform.plans.entries import assemble_entries, entries_from_tables, read_entries, rebuild_seasons, store_entries
from gridform.sources.tables import Tables
from gridform.streaming import Landing, refresh_entries


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def landing(tmp_path) -> Landing:
    found = Landing(*[str(tmp_path / "landing" / name) for name in ("results", "quali", "laps")])
    for folder in astuple(found):
        (tmp_path / folder).mkdir(parents=True)
    return found


def test_rows_arrive_late_and_in_any_order(spark, odd, tmp_path, landing):
    t = Tables(spark, odd)
    sessions = {"results": t.race_results, "quali": t.quali_results, "laps": t.lap_times}
    part = F.abs(F.xxhash64("event_id", "driver_number")) % 3
    target = f"{tmp_path}/entries"
    seen: dict[str, list[int]] = {name: [] for name in sessions}

    def deliver(name: str, number: int, again: bool = False) -> None:
        sessions[name].where(part == number).write.parquet(f"{getattr(landing, name)}/{number}{'-again' * again}")
        seen[name].append(number)

    def refreshed() -> list:
        refresh_entries(t.race_calendar, landing, target, f"{tmp_path}/stream").awaitTermination()
        return rows(read_entries(spark, target))

    def full_build() -> list:
        landed = {name: df.where(part.isin(seen[name])) for name, df in sessions.items()}
        return rows(assemble_entries(t.race_calendar, landed["quali"], landed["results"], landed["laps"]))

    deliver("laps", 0)
    deliver("quali", 1)
    assert refreshed() == []  # no results yet
    deliver("results", 0)
    deliver("results", 1)
    first = refreshed()
    assert first == full_build() and first
    deliver("quali", 0)  # only qualifying
    second = refreshed()
    assert second == full_build() != first
    deliver("laps", 1)  # only laps
    third = refreshed()
    assert third == full_build() != second
    deliver("laps", 1, again=True)
    deliver("results", 0, again=True)
    assert refreshed() == third == refreshed()
    for name in sessions:
        for number in {0, 1, 2} - set(seen[name]):
            deliver(name, number)
    assert refreshed() == rows(entries_from_tables(spark, odd))


def test_small_batches_and_the_registered_job(spark, odd, tmp_path, landing):
    t = Tables(spark, odd)
    t.race_results.repartition(3).write.parquet(f"{landing.results}/a")
    t.quali_results.repartition(2).write.parquet(f"{landing.quali}/a")
    t.lap_times.repartition(2).write.parquet(f"{landing.laps}/a")
    refresh_entries(t.race_calendar, landing, f"{tmp_path}/entries", f"{tmp_path}/stream", files_per_batch=1).awaitTermination()
    want = rows(entries_from_tables(spark, odd))
    assert rows(read_entries(spark, f"{tmp_path}/entries")) == want
    assert rows(queries.refresh_entries(spark, odd)) == want


def test_rebuild_clears_a_season_without_rows(spark, odd, tmp_path):
    entries = entries_from_tables(spark, odd)
    seasons = sorted(r.season for r in entries.select("season").distinct().collect())
    store_entries(entries, f"{tmp_path}/entries")
    for name in ("race_calendar", "quali_results", "lap_times"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd}/{name}.parquet")
    t = Tables(spark, odd)
    withdrawn = t.race_calendar.where(F.col("season") == seasons[1])
    t.race_results.join(withdrawn, "event_id", "left_anti").write.parquet(f"{tmp_path}/race_results.parquet")
    for _ in range(2):
        stored = rebuild_seasons(spark, str(tmp_path), f"{tmp_path}/entries", seasons[1], seasons[2])
        assert rows(stored) == rows(entries.where(F.col("season") != seasons[1]))

