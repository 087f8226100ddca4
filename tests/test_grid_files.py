"""Hand-made grid files: matched by header, refused as a whole, and text kept as typed. All rows are made up."""

from __future__ import annotations

import pytest

from gridform.sources.grid_files import import_grid_files
from gridform.sources.tables import UPCOMING_GRID

PLAIN = "Event_ID,Driver_ID,Grid_Position,Qualifying_Time,Race_ID,Circuit_Name\n1,7,1.0,90.25,2025_1,Prabel\n1,7,1.0,90.25,2025_1,Prabel\n"
MIXED = '﻿ Circuit_Name , Note, Race_ID ,Driver_ID,Event_ID,Qualifying_Time,Grid_Position\r\n"Été, ""x""\nB ",a,2025_2,8,2,,NaN\r\n,,,9,2,80,2\r\n'


def write(folder, **files):
    for name, text in files.items():
        (folder / f"{name.replace('_', ' ')}.csv").write_text(text, encoding="utf-8", newline="")
    return [str(folder)]


def test_columns_follow_their_headers(spark, tmp_path):
    files = tmp_path / "typed by hand"
    files.mkdir()
    found = import_grid_files(spark, write(files, first_race=PLAIN, second_race=MIXED), f"{tmp_path}/stored")
    assert found.schema == UPCOMING_GRID
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 7, 1.0, 90.25, "2025_1", "Prabel"),
        (1, 7, 1.0, 90.25, "2025_1", "Prabel"),
        (2, 8, None, None, "2025_2", 'Été, "x"\nB '),
        (2, 9, 2.0, 80.0, None, None),
    ], key=str)


@pytest.mark.parametrize(("text", "named"), [
    (PLAIN.replace("Race_ID", "race_id"), "Race_ID"),
    (PLAIN.replace("Qualifying_Time,", ""), "Qualifying_Time"),
    ("", "Circuit_Name"),
    (PLAIN.replace("90.25", "fast"), "fast"),
])
def test_a_bad_file_stores_nothing(spark, tmp_path, text, named):
    good, bad = tmp_path / "good", tmp_path / "bad"
    good.mkdir()
    bad.mkdir()
    import_grid_files(spark, write(good, a=PLAIN), f"{tmp_path}/stored")
    with pytest.raises(Exception, match=named):
        import_grid_files(spark, write(bad, a=PLAIN, b=text), f"{tmp_path}/stored")
    assert spark.read.parquet(f"{tmp_path}/stored").count() == 2
