"""Principal components and whitening of vectors, from their scatter alone.

Two passes over the distinct vectors give their mean and then the scatter
around it, a matrix as large as a vector's length squared however many rows
there are. Its pivoted Cholesky factor L is made orthogonal by rotating pairs
of columns (one-sided Jacobi): as the scatter is L times its transpose, the
squared lengths of the rotated columns are its eigenvalues and their directions
its components. Small eigenvalues keep their precision that way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.vectors import finite_vectors, matrix
from gridform.session import reliable_checkpoint

#: Components are rounded down to multiples of 1 / SCALE.
SCALE = 256
COLUMNS = [("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """L with L times its transpose equal to ``scatter``, taking the largest remaining diagonal first.

    It stops where only rounding is left, so L has as many columns as ``scatter`` has rank.
    """
    left, columns = scatter.astype(np.float64).copy(), []
    least = left.diagonal().max(initial=0.0) * len(left) * np.finfo(np.float64).eps
    for _ in range(len(left)):
        pivot = int(np.argmax(left.diagonal()))
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot], left[:, pivot] = 0.0, 0.0
        columns.append(column)
    return np.array(columns).reshape(-1, len(left)).T


def jacobi_components(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor`` times its transpose, falling, and the unit components as columns.

    Pairs of columns are rotated until each pair is orthogonal to rounding.
    """
    columns = factor.copy()
    n = columns.shape[1]
    for _ in range(sweeps):
        turned = False
        for i in range(n - 1):
            for j in range(i + 1, n):
                a, b = columns[:, i], columns[:, j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= 1e-15 * np.sqrt(aa * bb):
                    continue
                turned = True
                slope = (bb - aa) / (2 * ab)
                tangent = (1.0 if slope >= 0 else -1.0) / (abs(slope) + np.hypot(1.0, slope))
                cosine = 1 / np.hypot(1.0, tangent)
                columns[:, [i, j]] = np.stack([cosine * (a - tangent * b), cosine * (b + tangent * a)], axis=1)
        if not turned:
            break
    lengths = np.linalg.norm(columns, axis=0)
    order = np.argsort(-lengths, kind="stable")
    return lengths[order] ** 2, columns[:, order] / lengths[order]


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` distinct vectors with per-dimension sums ``sums``; one column of ``components`` for each eigenvalue above 0."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def explained(self) -> np.ndarray:
        """Share of each component in the total variance."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """Whitened coordinates of each vector on the first ``most`` components."""
        return (vectors - self.mean) @ self.components[:, :most] / np.sqrt(self.variances[:most])

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact squared distance of ``n`` times each whole vector from ``sums``; None beyond 64 bits."""
        whole = vectors.astype(np.int64)
        if max(float(np.abs(whole).max(initial=0)) * self.n, *map(abs, self.sums)) ** 2 * 4 * len(self.sums) < 2.0**63:
            return ((whole * self.n - np.array(self.sums)) ** 2).sum(axis=1).tolist()
        exact = [sum((int(x) * self.n - s) ** 2 for x, s in zip(row, self.sums, strict=True)) for row in whole]
        return [e if e < 2**63 else None for e in exact]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the components of each usable vector in whole steps of 1 / ``SCALE``."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE))
    return finite_vectors(vectors.select("vec_id", "embedding")).select("vec_id", steps.alias("x"))


def scatter(rows: DataFrame, project) -> np.ndarray:
    """Sum over the column ``x`` of the outer products of ``project(x)``, added up in tasks of fixed-size results."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = 0.0
        for batch in batches:
            if len(batch):
                centred = project(matrix(batch["x"]))
                found = found + centred.T @ centred
        if np.ndim(found):
            yield pd.DataFrame({"at": np.arange(found.size), "v": found.ravel()})

    cells = rows.select("x").mapInPandas(partial, "at INT, v DOUBLE").groupBy("at").agg(F.sum("v").alias("v")).orderBy("at").collect()
    size = int(np.sqrt(len(cells)))
    return np.array([c["v"] for c in cells]).reshape(size, size)


def fitted(distinct: DataFrame) -> Whitening | None:
    """Mean, variances and components of the column ``x``; None for an empty table."""
    sums = distinct.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(F.sum("v").alias("s"), F.count("*").alias("n"))
    rows = sums.orderBy("at").collect()
    if not rows:
        return None
    n, mean = rows[0]["n"], np.array([r["s"] / r["n"] for r in rows])
    spread = scatter(distinct, lambda x: x - mean)
    values, components = jacobi_components(pivoted_cholesky(spread))
    return Whitening(n, [r["s"] for r in rows], values / n, components, float(np.trace(spread)) / n)


def whitened(vectors: DataFrame, most: int = 4) -> DataFrame:
    """Each vector on the first ``most`` components, scaled to variance 1, with what the fit is worth.

    ``vectors`` has ``vec_id`` and ``embedding``; further columns are ignored.
    Rows whose vector is null, of another length than usual or not finite are
    left out. The fit takes each distinct vector once, so copies weigh no more.
    Columns: ``vec_id``, ``component`` (from 1), ``n`` (distinct vectors),
    ``deviation`` (see ``Whitening.deviations``), ``whitened``, ``explained``
    (share of the total variance) and ``identity_error``, the largest difference
    between the covariance of the distinct vectors' results and the identity.
    Components without variance are left out, so vectors that are all equal, like
    an empty table, give no rows.
    """
    rows = whole_vectors(vectors)
    distinct = reliable_checkpoint(rows.select("x").distinct())
    fit = fitted(distinct)
    found = min(most, len(fit.variances)) if fit else 0
    if not found:
        return rows.select("vec_id", *[F.lit(0).cast(kind).alias(name) for name, kind in COLUMNS]).limit(0)
    error = float(np.abs(scatter(distinct, lambda x: fit.apply(x, most)) / fit.n - np.eye(found)).max())

    @F.pandas_udf("deviation BIGINT, coordinates ARRAY<DOUBLE>")
    def measures(x: pd.Series) -> pd.DataFrame:
        own = matrix(x) if len(x) else np.zeros((0, len(fit.sums)))
        return pd.DataFrame({"deviation": pd.Series(fit.deviations(own), dtype="Int64"), "coordinates": list(fit.apply(own, most))})

    shares = F.array(*[F.lit(float(s)) for s in fit.explained()[:found]])
    return (
        rows.select("vec_id", measures("x").alias("m"))
        .select("vec_id", "m.deviation", F.posexplode("m.coordinates").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened",
            F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )
