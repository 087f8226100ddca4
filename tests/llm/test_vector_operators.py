"""Vector operators against brute force in numpy, with odd rows: copies, ties, nulls, zeros and empty tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from gridform.llm import neighbour_forest, queries, vector_codes, whitening

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, score STRING"
NAN = float("nan")


def vectors(seed: int, n: int, length: int = 16) -> np.ndarray:
    """Points around a few centres, every tenth a copy of the first."""
    rng = np.random.default_rng(seed)
    made = (rng.standard_normal((5, length))[rng.integers(0, 5, n)] + rng.standard_normal((n, length))).astype(np.float32)
    made[::10] = made[0]
    return made


def table(spark, made: np.ndarray, odd: bool = True):
    """The vectors with shuffled ids, a clashing column, and rows that take no part."""
    rows = [((i * 7) % len(made), v.tolist(), None if i % 4 == 0 else i % 4, "x") for i, v in enumerate(made)]
    width = made.shape[1]
    if odd:
        rows += [(10_000, None, 1, None), (10_050, [NAN] * width, 1, ""), (10_100, [None] + [1.0] * (width - 1), None, "y"), (10_150, [float("inf")] * width, 2, "z"), (10_200, [], 2, "z"), (10_250, [1.0], 2, "z")]
    kept = {r[0]: np.array(r[1], dtype=np.float64) for r in rows[: len(made)]}
    return spark.createDataFrame(rows, SCHEMA).repartition(3), dict(sorted(kept.items())), {r[0]: r[2] for r in rows}


@pytest.fixture
def stored(spark, tmp_path):
    """Writes a table as ``embeddings`` of a new folder and returns the folder."""

    def write(df):
        df.write.parquet(f"{tmp_path}/embeddings.parquet")
        return str(tmp_path)

    return write


def nearest_by_brute_force(kept: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    own = kept[query]
    cosine = {i: float((v * own).sum() / np.sqrt((v * v).sum() * (own * own).sum())) for i, v in kept.items() if i != query and v.any()}
    return sorted(cosine.items(), key=lambda c: (-round(c[1], 12), c[0]))[:k]


def test_neighbours_equal_brute_force_on_a_small_table(spark, stored):
    made = vectors(1, 300)
    made[5] = 0  # a zero vector is neither query nor answer
    df, kept, _ = table(spark, made)
    found = {}
    for r in queries.nearest_vectors(spark, stored(df)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    asked = [i for i, v in kept.items() if i % 50 == 0 and v.any()]
    assert sorted(found) == asked
    for query in asked:
        want = nearest_by_brute_force(kept, query, 5)
        assert [i for i, _ in found[query]] == [i for i, _ in want]
        assert [s for _, s in found[query]] == pytest.approx([s for _, s in want], abs=1e-14)


def test_forest_finds_nine_in_ten_with_part_of_the_rows(spark):
    made = np.random.default_rng(3).standard_normal((6000, 32)).astype(np.float32)
    df, kept, _ = table(spark, made, odd=False)
    settings = neighbour_forest.ForestSettings(least=100)
    found = {}
    for r in neighbour_forest.nearest(df, df.where("vec_id < 60"), 5, settings).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(found[q] & {i for i, _ in nearest_by_brute_force(kept, q, 5)}) for q in range(60)]
    assert sum(hits) >= 0.9 * 5 * 60
    units = neighbour_forest.units_of(made.astype(np.float64))
    looked_at = [len(rows) for rows in neighbour_forest.PrefixForest(units, settings).candidates(units[:60])]
    assert np.mean(looked_at) < 0.7 * len(made)


def test_neighbours_of_few_rows_and_none(spark):
    df, kept, _ = table(spark, vectors(2, 3), odd=False)
    found = neighbour_forest.nearest(df, df, 5).collect()
    assert sorted((r.query_id, r["rank"]) for r in found) == [(q, n) for q in range(3) for n in (1, 2)]
    assert neighbour_forest.nearest(df.limit(0), df, 5).count() == 0
    assert neighbour_forest.nearest(df, df.limit(0), 5).count() == 0


def codes_by_brute_force(kept: dict[int, np.ndarray], parts: int = 8, entries: int = 16, rounds: int = 6):
    """Plain k-means on every part, in whole numbers."""
    whole = np.floor(4096 * np.array(list(kept.values()))).astype(np.int64).reshape(len(kept), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        away = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        closest = away.argmin(axis=2)
        if turn < rounds:
            for p in range(parts):
                for e in set(closest[:, p]):
                    own = whole[closest[:, p] == e, p]
                    books[p, e] = own.sum(axis=0) // len(own)
    return closest, away.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize(("seed", "n"), [(4, 400), (5, 9), (6, 1)])
def test_codes_equal_plain_k_means(spark, stored, seed, n):
    df, kept, labels = table(spark, vectors(seed, n))
    closest, errors, books = codes_by_brute_force(kept)
    by_label: dict = {}
    for i, e in zip(kept, errors.tolist(), strict=True):
        by_label[labels[i]] = by_label.get(labels[i], 0) + e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    want = [(i, "".join(f"{c:02x}" for c in code), e, by_label[labels[i]], digest) for i, code, e in zip(kept, closest.tolist(), errors.tolist(), strict=True)]
    assert sorted(map(tuple, queries.compressed_vectors(spark, stored(df)).collect())) == want


def test_bounds_hold_while_entries_move():
    """Remembered bounds never let a closer entry pass, with ties in plenty."""
    rng = np.random.default_rng(8)
    points, book = rng.integers(-4, 5, (2000, 2)), rng.integers(-4, 5, (16, 2))
    near, bounds = vector_codes.measured(points, book, 4)
    for keep in (4, 4, 3, 2, 2, 1):
        new = book + rng.integers(-1, 2, book.shape)
        moved = np.sqrt(((new - book) ** 2).sum(axis=1)) * (1 + vector_codes.SLACK)
        near, bounds, needed = vector_codes.reassigned(points, new, *vector_codes.shortened(near, bounds, keep), moved)
        book = new
        assert (near[:, 0] == vector_codes.squared_distances(points, book).argmin(axis=1)).all()
        assert needed.min() >= 1 and needed.max() <= keep + 1


def test_codes_of_uneven_lengths_and_no_rows(spark):
    df, _, _ = table(spark, vectors(7, 40, length=10))
    codes, books = vector_codes.coded(df)
    assert codes.count() == 40 and books.shape == (8, 16, 2) and not books[5:].any()
    assert vector_codes.coded(df.limit(0), ["label"])[0].count() == 0


def test_whitening_equals_eigenvectors(spark, stored):
    df, kept, _ = table(spark, vectors(9, 500))
    whole = np.floor(256 * np.array(list(kept.values()))).astype(np.int64)
    distinct = np.unique(whole, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1], components[:, ::-1]
    found = queries.whitened_vectors(spark, stored(df)).orderBy("vec_id", "component").toPandas()
    assert found.vec_id.tolist() == [i for i in kept for _ in range(4)] and found.component.tolist() == [1, 2, 3, 4] * len(kept)
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9
    assert found.deviation[::4].tolist() == ((n * whole - sums) ** 2).sum(axis=1).tolist()
    assert found.explained[:4].to_numpy() == pytest.approx(values[:4] / values.sum())
    want = (whole - sums / n) @ components[:, :4] / np.sqrt(values[:4])
    got = found.whitened.to_numpy().reshape(-1, 4)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9


def test_whitening_without_variance(spark):
    flat = np.zeros((30, 6), dtype=np.float32)
    flat[:, 2] = np.arange(30)
    df, _, _ = table(spark, flat)
    found = whitening.whitened(df).collect()
    assert {r.component for r in found} == {1} and len(found) == 30 and found[0].explained == pytest.approx(1)
    df, _, _ = table(spark, np.ones((5, 6), dtype=np.float32))
    assert whitening.whitened(df).count() == 0
    assert whitening.whitened(df.limit(0)).count() == 0


def test_deviations_beyond_64_bits_are_null():
    fit = whitening.Whitening(10**9, [0, 0], np.ones(1), np.ones((2, 1)), 1.0)
    assert fit.deviations(np.array([[3.0, 0.0], [10.0, 0.0]])) == [9 * 10**18, None]
    assert whitening.Whitening(2, [1, 1], np.ones(1), np.ones((2, 1)), 1.0).deviations(np.array([[3.0, 0.0]])) == [26]
