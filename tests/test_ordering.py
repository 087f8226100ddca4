"""Distributed running totals, ordinals and blocked rolling frames against brute force."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridform.operators.ordering import Frame, ordinals, rolling, rolling_simple, running_totals


def _rows(seed: int = 7, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One key holds about a third of the rows; values include nulls.
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randrange(12)}"
        val = None if rnd.random() < 0.15 else rnd.randrange(-5, 30)
        rows.append((key, i, val))
    return rows


@pytest.mark.parametrize("strategy", ["blocked", "window", "auto"])
def test_running_totals_match_cumulative_sums(spark, strategy):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(5)
    got = running_totals(
        df, ["t"], {"before": F.coalesce(F.col("v"), F.lit(0))}, keys=["k"], strategy=strategy
    ).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "t", "v"]).sort_values(["k", "t"])
    pdf["before"] = pdf.groupby("k")["v"].transform(lambda s: s.fillna(0).cumsum().shift(1, fill_value=0))
    merged = got.merge(pdf, on=["k", "t"], suffixes=("", "_want"))
    assert len(merged) == len(rows)
    assert (merged["before"] == merged["before_want"]).all()


@pytest.mark.parametrize("strategy", ["blocked", "auto"])
def test_global_ordinals_are_dense(spark, strategy):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("x")).repartition(7)
    got = sorted((r.x, r._pos) for r in ordinals(df, ["x"], name="_pos", strategy=strategy).collect())
    assert [p for _, p in got] == list(range(1000))
    assert [x for x, _ in got] == list(range(1000))


@pytest.mark.parametrize("block_rows", [5, 8, 64])
def test_blocked_rolling_equals_plain_windows(spark, block_rows):
    rows = _rows(seed=block_rows)
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(4)
    frames = [
        Frame("avg5", "avg", "v", -4),
        Frame("sum3_prev", "sum", "v", -3, -1),
        Frame("n22", "count", None, -21) if block_rows > 21 else Frame("n2", "count", None, -2),
    ]
    got = rolling(df, ["k"], ["t"], frames, block_rows=block_rows, strategy="blocked").toPandas().sort_values(["k", "t"])
    want = rolling_simple(df, ["k"], ["t"], frames).toPandas().sort_values(["k", "t"])
    assert len(got) == len(want) == len(rows)
    pd.testing.assert_frame_equal(got.reset_index(drop=True), want.reset_index(drop=True), check_dtype=False)


def test_rolling_rejects_forward_frames(spark):
    df = spark.createDataFrame([("a", 1, 1)], "k string, t int, v int")
    with pytest.raises(ValueError):
        rolling(df, ["k"], ["t"], [Frame("x", "sum", "v", -1, 1)])


def test_split_and_whole_keys_agree(spark):
    rows = _rows(seed=3)
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(3)
    frames = [Frame("avg5", "avg", "v", -4)]
    want = rolling_simple(df, ["k"], ["t"], frames).toPandas().sort_values(["k", "t"]).reset_index(drop=True)
    # The hot key holds more rows than a 16-row block.
    assert df.groupBy("k").count().agg({"count": "max"}).first()[0] > 16
    split = rolling(df, ["k"], ["t"], frames, block_rows=16, keep_ordinal=True, strategy="blocked").toPandas()
    whole = rolling(df, ["k"], ["t"], frames, keep_ordinal=True).toPandas()
    for got in (split, whole):
        got = got.sort_values(["k", "t"]).reset_index(drop=True)
        pd.testing.assert_frame_equal(got.drop(columns=["_gf_ord"]), want, check_dtype=False)
        assert (got.groupby("k")["_gf_ord"].apply(lambda s: list(s) == list(range(len(s))))).all()
