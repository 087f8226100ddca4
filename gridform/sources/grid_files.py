"""Hand-made CSV files of upcoming grids: matched by header name, checked as a whole, then stored."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridform.session import reliable_checkpoint
from gridform.sources.tables import UPCOMING_GRID

#: Header of each column of the upcoming grid.
GRID_HEADERS = {
    "event_id": "Event_ID",
    "driver_id": "Driver_ID",
    "grid_position": "Grid_Position",
    "qualifying_time": "Qualifying_Time",
    "race_id": "Race_ID",
    "circuit_name": "Circuit_Name",
}


def files_by_header(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """The CSV files below ``paths`` by their first line; they are typed by hand, so small and few. An empty one raises."""
    whole = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    first = F.regexp_extract(F.decode("content", "UTF-8"), r"^\x{FEFF}?([^\r\n]*)", 1)
    by_header = whole.groupBy(first.alias("header")).agg(F.collect_list("path").alias("files"))
    found = {r["header"]: r["files"] for r in by_header.collect()}
    listed = len(whole.inputFiles())  # scans pass over files without content
    if listed > sum(map(len, found.values())):
        raise ValueError(f"an empty file lacks required column(s): {', '.join(GRID_HEADERS.values())}")
    return found


def read_grid_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of all grid files as the table ``upcoming_grid``, repeats kept.

    Columns are found by their trimmed, otherwise exact headers, whatever their
    order; further columns are ignored. Raises ``ValueError`` with the file and
    the headers it lacks before any row is read. Empty cells and NaN are null; a
    cell that is no number where one belongs fails the job. Text keeps its
    outer spaces, quotes, commas and line breaks.
    """
    groups = files_by_header(spark, paths)
    columns = {header: next(csv.reader([header]), []) for header in groups}
    for header, files in groups.items():
        missing = set(GRID_HEADERS.values()) - {c.strip() for c in columns[header]}
        if missing:
            raise ValueError(f"{files[0]} lacks required column(s): {', '.join(sorted(missing))}")
    found = spark.createDataFrame([], UPCOMING_GRID)
    for header, files in groups.items():
        names = [c.strip() for c in columns[header]]
        cells = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        rows = (
            spark.read.schema(cells).option("header", True).option("multiLine", True).option("escape", '"')
            .option("mode", "FAILFAST").csv(files)
        )
        found = found.unionByName(rows.select(*[_cell(f"c{names.index(GRID_HEADERS[f.name])}", f) for f in UPCOMING_GRID]))
    return found


def _cell(column: str, field: T.StructField):
    value = F.nullif(F.col(column), F.lit("")).cast(field.dataType)
    return (F.when(~F.isnan(value), value) if field.dataType == T.DoubleType() else value).alias(field.name)


def import_grid_files(spark: SparkSession, paths: list[str], stored: str) -> DataFrame:
    """Read and check all files, then replace the stored grid with their rows.

    The rows are written down before the old grid goes, so a bad cell leaves it as it was.
    """
    reliable_checkpoint(read_grid_files(spark, paths)).write.mode("overwrite").parquet(stored)
    return spark.read.schema(UPCOMING_GRID).parquet(stored)
