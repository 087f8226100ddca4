"""Upcoming-race operators on small made-up grids and histories."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridform.operators import serving
from gridform.plans import upcoming

GRID = "event_id bigint, driver_id bigint, grid_position double, qualifying_time double, race_id string, circuit_name string"
CAL = "event_id bigint, series_id bigint, season int, round_no int"
FEAT = (
    "event_id bigint, series_id bigint, driver_number bigint, season int, round_no int, finish_position int, "
    "status string, avg_racecraft_l22 double, track_specialization_l22 double, team_avg_pace_delta_l22 double, "
    "overall_reliability_rate_l22 double, recent_car_pace_delta_l5 double"
)


def test_distinct_entrants_and_gap(spark):
    grid = spark.createDataFrame(
        [
            (9, 8, 3.0, 94.5, "2025_20", "X"),
            (9, 8, 3.0, 94.5, "2025_20", "X"),
            (9, 46, 9.0, 94.9, "2025_20", "X"),
            (9, 46, 7.0, 94.9, "2025_20", "X"),
            (9, 76, None, 93.0, "2025_20", "X"),
            (9, 76, None, None, "2025_20", "X"),
        ],
        GRID,
    )
    ent = {r.driver_id: r for r in serving.distinct_entrants(grid).collect()}
    assert ent[46].grid_position == 7.0 and ent[76].qualifying_time == 93.0
    gaps = serving.upcoming_gap_to_pole(grid).collect()
    assert len(gaps) == 5
    assert [r.qualifying_gap_to_pole for r in gaps if r.driver_id == 8] == [pytest.approx(1.5)]


def test_history_counts_numeric_order_and_rookies(spark):
    cal = spark.createDataFrame([(100, 1, 2025, 20), (101, 1, 2025, 21)], CAL)
    grid = spark.createDataFrame(
        [(100, 7, 1.0, 90.0, "2025_20", "X"), (101, 7, 2.0, 91.0, "2025_21", "Y"), (100, 99, 2.0, 92.0, "2025_20", "X")],
        GRID,
    )
    hist = []
    # Rounds 3 and 10 come before 20; round 20 itself and later rounds do not.
    for ev, rnd, fin, st in [(1, 3, 1, "DNF"), (2, 10, 4, "Finished"), (3, 20, 2, "Finished"), (4, 19, 6, "Retired")]:
        hist.append((ev, 1, 7, 2025, rnd, fin, st, 1.0, 0.0, 0.0, 1.0, 0.0))
    feats = spark.createDataFrame(hist, FEAT)
    targets = serving.with_targets(serving.distinct_entrants(grid), cal)
    pairs = serving.history_asof(targets, feats).collect()
    got = {(r.event_id, r.driver_id): set() for r in pairs}
    for r in pairs:
        if r.history_event_id is not None:
            got[(r.event_id, r.driver_id)].add(r.history_event_id)
    assert got == {(100, 7): {1, 2, 4}, (101, 7): {1, 2, 3, 4}, (100, 99): set()}
    last = serving.last_n_history(targets, feats.select("event_id", "series_id", "driver_number", "season", "round_no"), n=2)
    assert sorted((r.event_id, r.rn, r.history_event_id) for r in last.collect()) == [
        (100, 1, 4), (100, 2, 2), (101, 1, 3), (101, 2, 4)
    ]
    asof = {(r.event_id, r.driver_id): r for r in serving.asof_history_features(targets, feats).collect()}
    assert asof[(100, 7)].avg_finish_l5 == pytest.approx((1 + 4 + 6) / 3)
    assert asof[(100, 7)].recent_dnf_count_l5 == 1
    assert asof[(100, 99)].avg_finish_l5 is None and asof[(100, 99)].recent_dnf_count_l5 == 0
    strict = serving.asof_history_features(targets, feats, dnf_rule="not_finished")
    assert {(r.event_id, r.driver_id): r.recent_dnf_count_l5 for r in strict.collect()}[(100, 7)] == 2


def test_prediction_input_two_races_unseen_circuit(spark):
    cal = spark.createDataFrame([(100, 1, 2025, 20), (200, 1, 2025, 21)], CAL)
    grid = spark.createDataFrame(
        [(100, 7, 1.0, 90.0, "2025_20", "Known"), (100, 8, None, None, "2025_20", "Known"),
         (200, 7, 2.0, 91.0, "2025_21", "Brand New")],
        GRID,
    )
    feats = spark.createDataFrame([(1, 1, 7, 2025, 3, 2, "Finished", 1.0, 0.5, 0.1, 1.0, 0.2)], FEAT)
    vocab = spark.createDataFrame([("Known", 0)], "circuit_name string, circuit_slot int")
    rows = {(r.event_id, r.driver_id): r for r in upcoming.prediction_input(grid, cal, feats, vocab).collect()}
    assert set(rows) == {(100, 7), (100, 8), (200, 7)}
    assert rows[(100, 8)].avg_finish_l5 == 2.0  # filled with the race's median
    assert rows[(100, 8)].grid_position == 1.0
    assert rows[(200, 7)].circuit_slot is None and rows[(100, 7)].circuit_slot == 0
    assert rows[(100, 8)].recent_dnf_count_l5 == 0.0


def test_median_impute_even_count(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 10.0), (1, None), (2, None)], "event_id int, x double")
    out = sorted((r.event_id, r.x) for r in serving.median_impute(df, ["x"]).collect() if r.x is None or r.x == 2.5)
    assert (1, 2.5) in out and (2, None) in out


def test_select_winners_and_report(spark):
    df = spark.createDataFrame(
        [(1, 10, 0.4), (1, 11, 0.3), (1, 12, 0.2), (1, 13, 0.1), (2, 20, 0.5), (2, 21, 0.7), (2, 22, 0.1)],
        "event_id bigint, driver_id bigint, podium_probability double",
    )
    sel = serving.select_winners(df)
    kept = sorted((r.event_id, r.driver_id, r.rank) for r in sel.where("selected").collect())
    assert kept == [(1, 10, 1), (1, 11, 2), (1, 12, 3), (2, 20, 2), (2, 21, 1)]
    names = spark.createDataFrame([(2, 21, "KES")], "event_id bigint, driver_id bigint, code string")
    names = names.unionByName(
        df.select("event_id", "driver_id").where("driver_id <> 21").withColumn(
            "code", F.concat(F.lit("Driver_"), F.col("driver_id").cast("string"))
        )
    )
    lines = {(r.event_id, r.rank): r.line for r in serving.prediction_report(sel, names).collect()}
    assert lines[(2, 1)] == "1. KES (Driver ID: 21) — Podium Probability: 0.700"
    assert lines[(2, 2)] == "2. Driver_20 (Driver ID: 20) — Podium Probability: 0.500"


def test_driver_names(spark):
    ent = spark.createDataFrame([(5, 17, "2025_3"), (5, 99, "2025_3")], "event_id bigint, driver_id bigint, race_id string")
    cal = spark.createDataFrame([(5, 2, 2025, 3)], CAL)
    roster = spark.createDataFrame(
        [(2, 2025, 17, "KES"), (2, 2025, 17, "ABC"), (2, 2024, 99, "OLD")],
        "series_id bigint, season int, car_number bigint, abbreviation string",
    )
    got = {r.driver_id: r.code for r in serving.driver_names(ent, cal, roster).collect()}
    assert got == {17: "ABC", 99: "Driver_99"}


def test_conform_columns_rejects_missing(spark):
    grid = spark.createDataFrame([(1, 7, 1.0, "2025_1", "X")], "event_id bigint, ` driver_id ` bigint, grid_position double, race_id string, circuit_name string")
    with pytest.raises(ValueError, match="qualifying_time"):
        upcoming.conform_columns(grid, serving.UPCOMING_COLUMNS)
