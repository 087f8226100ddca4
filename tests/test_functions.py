"""Scalar column functions: durations, race ids, flags and labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridform.functions import (
    best_time,
    duration_ms,
    is_dnf,
    is_finished,
    is_status_dnf,
    latest_time_seconds,
    podium_label,
    race_id,
    race_id_round,
    race_id_season,
)


def test_duration_text(spark):
    cases = [
        ("0 days 00:01:25.432000", 85432),
        ("0 days 00:01:25", 85000),
        ("0 days 00:01:25.4", 85400),
        ("0 days 00:01:25.4329", 85432),
        ("1 days 00:00:00.000001", 86400000),
        ("NaT", None),
        ("", None),
        ("1:25.432", None),
        (" 0 days 00:01:25.432000", None),
        ("0 days 00:01:25.432000 ", None),
        ("0 days 00:01:25.4320001", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(duration_ms("t")).collect()]
    assert got == [want for _, want in cases]


def test_best_and_latest_time(spark):
    df = spark.createDataFrame(
        [(80500, 80100, 80300), (81000, None, None), (None, None, None), (80000, 79000, 79500)],
        "q1 bigint, q2 bigint, q3 bigint",
    )
    rows = df.select(best_time("q1", "q2", "q3").alias("b"), latest_time_seconds("q1", "q2", "q3").alias("l")).collect()
    assert [r.b for r in rows] == [80100, 81000, None, 79000]
    assert [r.l for r in rows] == [80.3, 81.0, None, 79.5]


def test_race_id_round_trip(spark):
    df = spark.createDataFrame([(2019, 0), (2025, 12), (2025, 7)], "season int, round_no int")
    ids = [r[0] for r in df.select(race_id()).collect()]
    assert ids == ["2019_0", "2025_12", "2025_7"]
    parsed = spark.createDataFrame([("2025_20",), ("2025_3",)], "race_id string").select(
        race_id_season().alias("s"), race_id_round().alias("r")
    )
    assert [(r.s, r.r) for r in parsed.collect()] == [(2025, 20), (2025, 3)]


def test_malformed_race_id_fails(spark):
    bad = spark.createDataFrame([("2025_Australia",)], "race_id string").select(race_id_round())
    with pytest.raises(Exception):
        bad.collect()


def test_finish_flags_and_label(spark):
    statuses = ["Finished", "finished", "Finished ", "+1 Lap", "DNF", "Retired", None]
    df = spark.createDataFrame([(s,) for s in statuses], "status string")
    rows = df.select(is_finished().alias("f"), is_dnf().alias("d"), is_status_dnf().alias("x")).collect()
    assert [r.f for r in rows] == [1, 0, 0, 0, 0, 0, 0]
    assert [r.d for r in rows] == [0, 1, 1, 1, 1, 1, 1]
    assert [r.x for r in rows] == [0, 0, 0, 0, 1, 0, 0]
    fin = spark.createDataFrame([(1,), (3,), (4,), (None,), (0,)], "finish_position int")
    assert [r[0] for r in fin.select(podium_label()).collect()] == [1, 1, 0, 0, 0]


def test_functions_stay_in_codegen(spark):
    df = spark.createDataFrame([("0 days 00:01:25.432000",)], "t string").select(duration_ms(F.col("t")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
