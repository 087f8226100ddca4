"""Product quantisation: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by k-means over all vectors, in whole numbers, so that
the result is the same on any cluster. From round to round each part remembers
its closest entries with a bound on the distance of each, and one outer bound
for all entries further away. When the entries move, the bounds give way by the
distances moved. Only where they no longer prove which entry is closest are
distances measured anew, in whole numbers. How many entries are remembered
follows from how many were needed in the round before.

Each round is one pass over a stored table. Its tasks add up the parts of each
entry, so only sums of a fixed size leave them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridform.llm.vectors import finite_vectors
from gridform.session import new_run_dir

#: Components are rounded down to multiples of 1 / SCALE. Up to LARGEST their distances fit in 64 bits.
SCALE, LARGEST = 4096, 2.0**17
#: Measured bounds are widened by this share of themselves, to outweigh rounding.
SLACK = 1e-6
STATE = "parts ARRAY<INT>, near ARRAY<TINYINT>, bounds ARRAY<FLOAT>, error BIGINT, totals ARRAY<BIGINT>"


@dataclass(frozen=True)
class CodeSettings:
    """Parts a vector is cut into, entries of each part's codebook, and rounds of k-means."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6


def squared_distances(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Whole squared distance of each point to each entry."""
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in book], axis=1)


def widened(nearest: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Bounds from distances: the first at least, the others at most as large."""
    return np.concatenate([nearest[:, None] * (1 + SLACK), others * (1 - SLACK)], axis=1)


def measured(points: np.ndarray, book: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` closest entries of each point and their bounds, then the outer bound. Ties go to the lower entry."""
    squares = squared_distances(points, book)
    order = np.argsort(squares, axis=1, kind="stable")
    away = np.sqrt(np.take_along_axis(squares, order, axis=1).astype(np.float64))
    away = np.concatenate([away, np.full((len(away), 1), np.inf)], axis=1)[:, : keep + 1]
    return order[:, :keep], widened(away[:, 0], away[:, 1:])


def reassigned(
    points: np.ndarray, book: np.ndarray, near: np.ndarray, bounds: np.ndarray, moved: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``near`` and ``bounds`` after the entries moved by ``moved``, and how many entries each point needed.

    A point whose closest entry is proved by the bounds needs one. Where the
    outer bound holds, its listed entries are measured; else all are, which
    counts as one more than are listed.
    """
    keep = near.shape[1]
    bounds = np.concatenate(
        [bounds[:, :1] + moved[near[:, :1]], bounds[:, 1:keep] - moved[near[:, 1:]], bounds[:, keep:] - moved.max()], axis=1
    )
    within = bounds[:, 1:] <= bounds[:, :1]
    needed = 1 + np.where(within.any(axis=1), keep - np.argmax(within[:, ::-1], axis=1), 0)
    unsure = np.flatnonzero(needed > 1)
    if len(unsure):
        listed = near[unsure]
        squares = ((points[unsure][:, None] - book[listed]) ** 2).sum(axis=2)
        order = np.lexsort((listed, squares), axis=1)
        away = np.sqrt(np.take_along_axis(squares, order, axis=1).astype(np.float64))
        outer = bounds[unsure, keep]
        near[unsure] = np.take_along_axis(listed, order, axis=1)
        bounds[unsure, :keep] = widened(away[:, 0], away[:, 1:])
        open_to_all = away[:, 0] * (1 + SLACK) >= outer
        needed[unsure] = np.where(open_to_all, keep + 1, np.minimum(needed[unsure], keep))
        rest = unsure[open_to_all]
        if len(rest):
            near[rest], bounds[rest] = measured(points[rest], book, keep)
    return near, bounds, needed


def shortened(near: np.ndarray, bounds: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``keep`` entries; the outer bound takes in those dropped."""
    return near[:, :keep], np.concatenate([bounds[:, :keep], bounds[:, keep:].min(axis=1, keepdims=True)], axis=1)


def _lists(column: pa.Array, dtype: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return flat.reshape(len(column), -1)


def _outward(bounds: np.ndarray) -> np.ndarray:
    """The bounds in single precision, rounded so that they still hold."""
    found = bounds.astype(np.float32)
    found[..., :1] = np.nextafter(found[..., :1], np.float32(np.inf))
    found[..., 1:] = np.nextafter(found[..., 1:], np.float32(-np.inf))
    return found


def _column(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel(), type=kind))


def _pass(names: Sequence[str], books: np.ndarray, moved: np.ndarray | None, keep: int):
    """One round over Arrow batches: assign every part, and end with a row of totals.

    ``totals`` holds the sum of each entry's parts, their number, and how many
    parts needed 1, 2, ... entries. Its row has nulls elsewhere.
    """
    parts, entries, length = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts, needs = np.zeros(books.shape, dtype=np.int64), np.zeros((parts, entries), dtype=np.int64), np.zeros(entries + 2, dtype=np.int64)
        schema = None
        for batch in batches:
            if not len(batch):
                continue
            points = _lists(batch.column("parts"), np.int64).reshape(-1, parts, length)
            near = np.empty((len(points), parts, keep), dtype=np.int64)
            bounds = np.empty((len(points), parts, keep + 1))
            if moved is not None:
                old = _lists(batch.column("near"), np.int64).reshape(len(points), parts, -1)
                old_bounds = _lists(batch.column("bounds"), np.float64).reshape(len(points), parts, -1)
            error = np.zeros(len(points), dtype=np.int64)
            for p, book in enumerate(books):
                own = points[:, p]
                if moved is None:
                    near[:, p], bounds[:, p] = measured(own, book, keep)
                else:
                    near[:, p], bounds[:, p], needed = reassigned(own, book, *shortened(old[:, p], old_bounds[:, p], keep), moved[p])
                    needs += np.bincount(needed, minlength=len(needs))
                closest = near[:, p, 0]
                np.add.at(sums[p], closest, own)
                counts[p] += np.bincount(closest, minlength=entries)
                error += ((own - book[closest]) ** 2).sum(axis=1)
            columns = [batch.column(n) for n in names] + [
                batch.column("parts"), _column(near.reshape(len(points), -1), pa.int8()),
                _column(_outward(bounds).reshape(len(points), -1), pa.float32()), pa.array(error), pa.nulls(len(points), pa.list_(pa.int64())),
            ]
            made = pa.RecordBatch.from_arrays(columns, names=[*names, "parts", "near", "bounds", "error", "totals"])
            schema = made.schema
            yield made
        if schema is not None:
            totals = np.concatenate([sums.ravel(), counts.ravel(), needs])
            last = [pa.nulls(1, f.type) for f in schema][:-1] + [_column(totals[None], pa.int64())]
            yield pa.RecordBatch.from_arrays(last, schema=schema)

    return assign


def entries_needed(needs: np.ndarray, keep: int, entries: int) -> int:
    """How many entries to remember next: as many as all but one part in a hundred needed, an eighth of all at least."""
    enough = int(np.searchsorted(np.cumsum(needs), 0.99 * needs.sum()))
    return min(keep, max(enough, entries // 8, 1))


def coded(vectors: DataFrame, keep_columns: Sequence[str] = (), settings: CodeSettings = CodeSettings()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts, entries, length) in whole numbers.

    The table has ``vec_id``, ``keep_columns``, ``code`` (the entry of each part)
    and ``error``, the squared distance to the coded vector, for each row whose
    vector has the usual length and finite components under ``LARGEST``. Other
    rows are left out, and an empty table gives an empty one. The codebooks start
    as the vectors with the smallest ``vec_id``; with fewer vectors than entries
    they are that much smaller. An entry that no part is nearest to stays. If the
    length can't be cut into equal parts, zeros fill up the last ones.
    """
    spark = vectors.sparkSession
    names = ["vec_id", *keep_columns]
    small = F.forall("embedding", lambda c: F.abs(c) < LARGEST)
    rows = finite_vectors(vectors.select(*names, "embedding")).where(small)
    table = rows.select(*names, F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("int")).alias("parts"))
    start = [r["parts"] for r in table.orderBy(F.asc_nulls_last("vec_id"), "parts").limit(settings.entries).collect()]
    if not start:
        return table.select(*names, F.col("parts").cast("array<bigint>").alias("code"), F.lit(0).cast("bigint").alias("error")), np.zeros((settings.parts, 0, 0), dtype=np.int64)
    fill = -len(start[0]) % settings.parts
    table = table.withColumn("parts", F.concat("parts", F.array_repeat(F.lit(0), fill)))
    books = np.array([[*s, *[0] * fill] for s in start], dtype=np.int64).reshape(len(start), settings.parts, -1).transpose(1, 0, 2)
    state = T.StructType([*table.select(*names).schema.fields, *T.StructType.fromDDL(STATE).fields])
    folder = new_run_dir(spark, "vector-codes")
    keep, moved = min(len(start), max(1, settings.entries // 4)), None
    for number in range(settings.rounds + 1):
        # Two folders take turns: each round replaces the table before the one it reads.
        path = f"{folder}/{number % 2}"
        table.mapInArrow(_pass(names, books, moved, keep), state).write.mode("overwrite").parquet(path)
        stored = spark.read.schema(state).parquet(path)
        if number == settings.rounds:
            break
        sums, counts, needs = _totals(stored, books)
        new = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books)
        moved = np.sqrt(((new - books) ** 2).sum(axis=2).astype(np.float64)) * (1 + SLACK)
        books = new
        if needs.any():
            keep = entries_needed(needs, keep, settings.entries)
        table = stored.where("totals IS NULL").select(*names, "parts", "near", "bounds")
    code = F.transform(F.sequence(F.lit(0), F.lit(settings.parts - 1)), lambda p: F.get("near", p * keep).cast("bigint"))
    return stored.where("totals IS NULL").select(*names, code.alias("code"), "error"), books


def _totals(stored: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tasks' totals added up: sums and counts of each entry, and the numbers of entries needed."""
    cells = stored.where("totals IS NOT NULL").select(F.posexplode("totals").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
    flat = np.array([r["n"] for r in cells.orderBy("at").collect()], dtype=np.int64)
    parts, entries, _ = books.shape
    sums, counts, needs = np.split(flat, [books.size, books.size + parts * entries])
    return sums.reshape(books.shape), counts.reshape(parts, entries), needs
