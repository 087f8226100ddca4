"""Helpers shared by the vector operators: which rows take part, and arrays as matrices."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector has only finite components and the table's usual length.

    Null vectors, vectors with a null, NaN or infinite component and empty ones
    are left out. Of several lengths the most frequent counts, then the longest.
    """
    finite = table.where(F.forall(column, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))) & (F.size(column) > 0))
    length = finite.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return finite.where(F.size(column) == (length["length"] if length else 0))


def matrix(arrays: Iterable, dtype: type = np.float64) -> np.ndarray:
    """One row for each array of equal length."""
    return np.stack([np.asarray(a, dtype=dtype) for a in arrays])
