"""Form features on hand-worked panels, and leak-free features never seeing later races."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridform.operators import form

ENTRY_SCHEMA = (
    "event_id bigint, series_id bigint, season int, round_no int, race_id string, circuit_name string, "
    "driver_number bigint, driver string, constructor string, team_key string, status string, "
    "finish_position int, grid_position int, qualifying_ms bigint, fastest_lap_ms bigint, pit_stop_duration double"
)


def entry(event, rnd, circuit, car, team, status, finish, grid, q_ms=None, lap_ms=None, season=2024):
    return (event, 1, season, rnd, f"{season}_{rnd}", circuit, car, f"D{car}", team, team, status,
            finish, grid, q_ms, lap_ms, None)


@pytest.fixture()
def one_driver(spark):
    # One driver over six races at two circuits; round 10 must follow round 5.
    rows = [
        entry(1, 1, "A", 7, "T", "Finished", 1, 2),
        entry(2, 2, "B", 7, "T", "+1 Lap", 5, 4),
        entry(3, 3, "A", 7, "T", "Finished", 3, 1),
        entry(4, 4, "B", 7, "T", "Retired", 20, None),
        entry(5, 5, "A", 7, "T", None, None, 6),
        entry(10, 10, "B", 7, "T", "Finished", 2, 3),
    ]
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


def by_event(df, col):
    return {r.event_id: r[col] for r in df.select("event_id", col).collect()}


def approx(d):
    return {k: (None if v is None else pytest.approx(v, abs=1e-6)) for k, v in d.items()}


def test_driver_windows(one_driver):
    d = form.with_driver_form(one_driver)
    assert by_event(d, "avg_finish_l5") == approx({1: 1, 2: 3, 3: 3, 4: 7.25, 5: 7.25, 10: 7.5})
    assert by_event(d, "recent_dnf_count_l5") == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3, 10: 3}
    assert by_event(d, "avg_racecraft_l22") == approx({1: 1, 2: 0, 3: -2 / 3, 4: -2 / 3, 5: -2 / 3, 10: -0.25})


def test_track_specialization(one_driver):
    t = form.with_track_specialization(one_driver)
    assert by_event(t, "track_specialization_l22") == approx({1: -1, 2: -4, 3: 0, 4: 3.5, 5: 0, 10: 0})


def test_team_windows(spark):
    rows = [
        entry(1, 1, "A", 1, "Red", "Finished", 1, 1, lap_ms=90000),
        entry(1, 1, "A", 2, "Red", "Finished", 2, 2, lap_ms=91000),
        entry(2, 2, "A", 1, "Red", "Finished", 1, 1, lap_ms=80000),
        entry(2, 2, "A", 2, "Red", "Retired", 2, 2, lap_ms=None),
        entry(3, 3, "A", 1, "Red", "Finished", 1, 1, lap_ms=85000),
        entry(3, 3, "A", 2, "Red", "Finished", 2, 2, lap_ms=84000),
    ]
    t = form.with_team_form(spark.createDataFrame(rows, ENTRY_SCHEMA))
    got = {(r.event_id, r.driver_number): r for r in t.collect()}
    delta = {k: v.car_pace_delta for k, v in got.items()}
    assert delta == approx({(1, 1): -0.5, (1, 2): 0.5, (2, 1): 0.0, (2, 2): None, (3, 1): 0.5, (3, 2): -0.5})
    w7 = {k: v.recent_car_pace_delta_l5 for k, v in got.items()}
    assert w7 == approx({(1, 1): -0.5, (1, 2): 0, (2, 1): 0, (2, 2): 0, (3, 1): 0.125, (3, 2): 0.125})
    w8 = {k: v.team_avg_pace_delta_l22 for k, v in got.items()}
    assert w8 == approx({(1, 1): -0.5, (1, 2): 0, (2, 1): 0, (2, 2): 0, (3, 1): 0.125, (3, 2): 0})
    w9 = {k: v.overall_reliability_rate_l22 for k, v in got.items()}
    assert w9 == approx({(1, 1): 1, (1, 2): 1, (2, 1): 1, (2, 2): 0.75, (3, 1): 0.8, (3, 2): 5 / 6})


def test_gap_to_pole(spark):
    rows = [
        entry(1, 1, "A", 1, "R", "Finished", 1, 1, q_ms=80100),
        entry(1, 1, "A", 2, "R", "Finished", 2, 2, q_ms=81000),
        entry(1, 1, "A", 3, "R", "Finished", 3, 3, q_ms=None),
    ]
    g = form.with_gap_to_pole(spark.createDataFrame(rows, ENTRY_SCHEMA))
    got = {r.driver_number: r.qualifying_gap_to_pole for r in g.collect()}
    assert got == approx({1: 0.0, 2: 0.9, 3: None})


def test_leak_free_features_ignore_later_races(spark):
    rows = []
    for rnd in range(1, 9):
        for car, team in ((1, "Red"), (2, "Red"), (3, "Blue")):
            finish = (rnd + car) % 4 + 1
            status = "Finished" if (rnd * car) % 3 else "Retired"
            rows.append(entry(rnd, rnd, "A" if rnd % 2 else "B", car, team, status, finish, car,
                              q_ms=80000 + car * 100, lap_ms=90000 + (rnd * car) % 7 * 100))
    full = spark.createDataFrame(rows, ENTRY_SCHEMA)
    cut = full.where(F.col("round_no") <= 5)
    a = {(r.event_id, r.driver_number): r for r in form.leak_free_features(full).collect()}
    b = {(r.event_id, r.driver_number): r for r in form.leak_free_features(cut).collect()}
    assert len(b) == 15
    for key, row in b.items():
        assert a[key] == row
    first = form.leak_free_features(full).where("event_id = 1").collect()
    assert all(r.avg_finish_l5 is None and r.recent_dnf_count_l5 == 0 for r in first)
    assert all(r.recent_car_pace_delta_l5 is None for r in first)


def test_feature_rows_do_not_depend_on_partitioning(spark, one_driver):
    a = sorted(form.build_features(one_driver).collect())
    b = sorted(form.build_features(one_driver.repartition(3).orderBy(F.rand(3))).collect())
    assert a == b


@pytest.mark.parametrize("features", [form.build_features, form.leak_free_features])
def test_split_path_gives_the_same_features(spark, odd, features):
    from gridform.plans.entries import entries_from_tables
    from gridform.session import reliable_checkpoint

    entries = reliable_checkpoint(entries_from_tables(spark, odd))
    results = {}
    for strategy in ("window", "blocked"):
        spark.conf.set(form.ROLLING_CONF, strategy)
        try:
            results[strategy] = sorted(tuple(r) for r in features(entries).collect())
        finally:
            spark.conf.unset(form.ROLLING_CONF)
    assert results["window"] == results["blocked"]
    assert len(results["window"]) == entries.count()
