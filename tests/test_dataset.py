"""Splits, folds, circuit vocabulary and feature alignment."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridform.operators import dataset as ds


def test_fold_blocks(spark):
    rows = spark.range(1550).select(F.col("id").alias("row_idx"), F.col("id").alias("event_id"))
    folds = ds.time_series_folds(rows).cache()
    tests = folds.where("role = 'test'").groupBy("fold").agg(F.min("p").alias("a"), F.count("*").alias("n"))
    got = sorted((r.fold, r.a, r.n) for r in tests.collect())
    assert got == [(0, 260, 258), (1, 518, 258), (2, 776, 258), (3, 1034, 258), (4, 1292, 258)]
    bounds = {f: a for f, a, _ in got}
    trains = folds.where("role = 'train'").groupBy("fold").agg(F.max("p").alias("m"), F.count("*").alias("n"))
    for r in trains.collect():
        assert r.m == bounds[r.fold] - 1 and r.n == bounds[r.fold]
    assert folds.where("p < 2").count() == 10


def test_split_offsets_and_race_boundaries(spark):
    rows = [(e, c, 2024, e) for e in range(1, 6) for c in range(1, 4)]
    df = spark.createDataFrame(rows, "event_id bigint, driver_number bigint, season int, round_no int")
    indexed = ds.chronological_order(df)
    split = ds.chronological_split(indexed, 4, 10)
    counts = {r.split: r.n for r in ds.split_sizes(split).collect()}
    assert counts == {"train": 4, "val": 6, "test": 5}
    by_race = ds.race_boundary_split(indexed, 4, 10)
    per_race = by_race.groupBy("event_id").agg(F.count_distinct("split").alias("k"))
    assert {r.k for r in per_race.collect()} == {1}
    assert {r.event_id: r.split for r in by_race.select("event_id", "split").distinct().collect()} == {
        1: "train", 2: "train", 3: "val", 4: "val", 5: "test"
    }


def test_vocabulary_from_train_only(spark):
    rows = [("b", "train"), ("a", "train"), ("z", "test"), ("a", "val"), ("Ä", "train")]
    df = spark.createDataFrame(rows, "circuit_name string, split string")
    vocab = {r.circuit_name: r.circuit_slot for r in ds.circuit_vocabulary(df).collect()}
    assert vocab == {"a": 0, "b": 1, "Ä": 2}
    enc = {r.circuit_name: r.circuit_slot for r in ds.encode_circuit(df, ds.circuit_vocabulary(df)).collect()}
    assert enc["z"] is None


def test_align_columns(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "k int, b double, extra double")
    out = ds.align_columns(df, ["a", "b"], keep=["k"])
    assert out.columns == ["k", "a", "b"]
    assert out.first().asDict() == {"k": 1, "a": 0.0, "b": 2.0}
    vec = df.select(ds.circuit_vector(F.lit(1), 3).alias("v"), ds.circuit_vector(F.lit(None), 2).alias("w")).first()
    assert vec.v == [0.0, 1.0, 0.0] and vec.w == [0.0, 0.0]
