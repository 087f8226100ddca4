"""Approximate nearest neighbours by cosine, with a forest of sorted hash strings.

Every tree has its own random hyperplanes. A vector's hash string in a tree is
the sequence of their sides it lies on, and the tree is the sorted array of
these strings: all strings with a common prefix stand together. A search
starts at the longest prefix that the query shares with any string, then
shortens the prefix in all trees at once until enough vectors share it. These
are compared exactly.

Tasks index the rows they read, in shards of bounded size, so no vector is
shuffled and every row is indexed. The queries go to all shards in blocks of
bounded size, and each shard returns its nearest few. Time therefore grows with
queries times rows, less the part of each shard that the forest rules out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.llm.vectors import finite_vectors, matrix
from gridform.session import new_run_dir

#: Rows indexed together, and queries sent to the tasks at once.
SHARD_ROWS = 32_768
QUERY_BLOCK = 8_192
BITS = 64
FOUND = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class ForestSettings:
    """Trees, and when a search stops: at ``share`` of a shard, ``least`` rows at least, repeats between trees counted."""

    trees: int = 64
    share: float = 0.5
    least: int = 4_096
    seed: int = 7


def hash_strings(units: np.ndarray, settings: ForestSettings) -> np.ndarray:
    """One ``BITS``-bit string for each tree (rows) and vector (columns), as unsigned integers."""
    planes = np.random.default_rng(settings.seed)
    found = np.empty((settings.trees, len(units)), dtype=np.uint64)
    for tree in range(settings.trees):
        side = units @ planes.standard_normal((units.shape[1], BITS)).astype(np.float32) > 0
        found[tree] = np.packbits(side, axis=1).view(">u8")[:, 0]
    return found


class PrefixForest:
    """Sorted hash strings of one shard; ``units`` are vectors of length 1."""

    def __init__(self, units: np.ndarray, settings: ForestSettings):
        self.settings, self.size = settings, len(units)
        strings = hash_strings(units, settings)
        self.order = np.argsort(strings, axis=1)
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def longest_prefix(self, strings: np.ndarray) -> int:
        """Bits that some query shares with its nearest string in any tree."""
        apart = np.uint64(2**BITS - 1)
        for own, asked in zip(self.sorted, strings, strict=True):
            at = np.searchsorted(own, asked)
            for near in (np.maximum(at - 1, 0), np.minimum(at, self.size - 1)):
                apart = min(apart, (own[near] ^ asked).min())
        return BITS - int(apart).bit_length()

    def candidates(self, units: np.ndarray) -> Iterator[np.ndarray]:
        """For each query the rows whose strings share a prefix with it, as short as needed to find enough."""
        strings = hash_strings(units, self.settings)
        want = min(max(self.settings.least, self.settings.share * self.size), self.settings.trees * self.size)
        first = np.zeros(strings.shape, dtype=np.int64)
        end = np.zeros(strings.shape, dtype=np.int64)
        short = np.arange(len(units))
        for depth in range(self.longest_prefix(strings), -1, -1):
            rest = np.uint64(2 ** (BITS - depth) - 1)
            for tree, own in enumerate(self.sorted):
                asked = strings[tree, short]
                first[tree, short] = np.searchsorted(own, asked & ~rest)
                end[tree, short] = np.searchsorted(own, asked | rest, side="right")
            short = short[(end - first)[:, short].sum(axis=0) < want]
            if not len(short):
                break
        for query in range(len(units)):
            seen = np.zeros(self.size, dtype=bool)
            for tree in range(self.settings.trees):
                seen[self.order[tree, first[tree, query] : end[tree, query]]] = True
            yield np.flatnonzero(seen)


def cosines(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with the query in double precision; equal rows get equal values."""
    rows, query = rows / np.abs(rows).max(axis=1, keepdims=True), query / np.abs(query).max()
    return (rows * query).sum(axis=1) / np.sqrt((rows * rows).sum(axis=1) * (query * query).sum())


def units_of(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1, in single precision."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def shard_nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, settings: ForestSettings) -> pd.DataFrame:
    """The ``k`` nearest rows of a shard for each query, the query's own row aside.

    Copies of a vector are searched as one; their ``k + 1`` smallest ids stand for
    them, as no more can be among a query's ``k`` nearest.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    _, first, copy_of = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    by_vector = np.argsort(copy_of.ravel(), kind="stable")
    sizes = np.bincount(copy_of.ravel())
    starts = np.cumsum(sizes) - sizes
    distinct = vectors[first]
    units = units_of(distinct)
    forest = PrefixForest(units, settings)
    asked = units_of(queries)
    found = []
    for query, rows in enumerate(forest.candidates(asked)):
        rough = units[rows] @ asked[query]
        if len(rows) > k + 1:  # single precision decides only what is clearly farther
            rows = rows[rough >= np.partition(rough, -k - 1)[-k - 1] - 1e-4]
        score = cosines(distinct[rows], queries[query])
        near = rows[np.lexsort((ids[first[rows]], -score))][: k + 1]
        members = np.concatenate([by_vector[starts[r] : starts[r] + min(sizes[r], k + 1)] for r in near])
        members = members[ids[members] != query_ids[query]]
        score = cosines(vectors[members], queries[query])
        best = np.lexsort((ids[members], -score))[:k]
        found.append((np.full(len(best), query_ids[query]), ids[members[best]], score[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` rows found nearest to each query.

    Both tables have ``vec_id`` and ``embedding``; further columns are ignored.
    Rows whose vector is null, zero, of another length than usual or not finite
    take no part, neither as queries nor as answers. A query's own ``vec_id`` is
    no answer. With fewer than ``k`` other rows all are returned, and an empty
    table gives an empty one. Equal scores go by ``vec_id``.
    """
    spark = vectors.sparkSession
    moving = F.exists("embedding", lambda c: c != 0)
    rows = finite_vectors(vectors.select("vec_id", "embedding")).where(moving)
    asked = finite_vectors(queries.select("vec_id", "embedding")).where(moving).toLocalIterator()
    folder = new_run_dir(spark, "neighbours")
    spark.createDataFrame([], FOUND).write.parquet(folder)
    while block := list(islice(asked, QUERY_BLOCK)):
        query_ids, query_vectors = np.array([r["vec_id"] for r in block]), matrix(r["embedding"] for r in block)

        def search(batches: Iterator[pd.DataFrame], query_ids=query_ids, query_vectors=query_vectors) -> Iterator[pd.DataFrame]:
            for shard in shards(batches):
                own = matrix(shard["embedding"])
                if own.shape[1] == query_vectors.shape[1]:
                    yield shard_nearest(shard["vec_id"].to_numpy(), own, query_ids, query_vectors, k, settings)

        rows.mapInPandas(search, FOUND).write.mode("append").parquet(folder)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        spark.read.schema(FOUND).parquet(folder)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def shards(batches: Iterator[pd.DataFrame], most: int = SHARD_ROWS) -> Iterator[pd.DataFrame]:
    """The rows of a task's batches, put together until there are ``most``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= most:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if size:
        yield pd.concat(held, ignore_index=True)
