"""Hand-made input and awkward values: missing columns, padded headers, odd names, bad durations, no scores."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridform import queries
from gridform.functions import duration_ms


def grid_folder(spark, sf001, folder, rename):
    for name in os.listdir(sf001):
        if name != "upcoming_grid.parquet":
            os.symlink(os.path.join(sf001, name), folder / name)
    table = spark.read.parquet(f"{sf001}/upcoming_grid.parquet")
    table.select(*[F.col(c).alias(rename.get(c, c)) for c in table.columns if rename.get(c, c)]).write.parquet(str(folder / "upcoming_grid.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [queries.conform_columns, queries.prediction_input])
def test_a_missing_column_is_named(spark, sf001, tmp_path, job):
    with pytest.raises(ValueError, match="qualifying_time"):
        job(spark, grid_folder(spark, sf001, tmp_path, {"qualifying_time": ""}))


def test_padded_headers_keep_their_values(spark, sf001, tmp_path):
    folder = grid_folder(spark, sf001, tmp_path, {"grid_position": " grid_position "})
    got, want = queries.conform_columns(spark, folder), queries.conform_columns(spark, sf001)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_bad_durations_are_null(spark):
    texts = ["0 days 00:01:25.432000", "0 days 00:01:25.432000\n", "99999999999999999999 days 00:00:00", "9223372036854775807 days 00:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(duration_ms("t").alias("ms")).collect()
    assert [r.ms for r in rows] == [85432, None, None, None]
