"""Text quality by supervised subword embeddings.

Words, character n-grams and word pairs are hashed to buckets with a learned
vector each. A document is the mean of its features' vectors, and a softmax
over two outputs gives its class. Vectors and outputs are trained together by
stochastic gradient descent on labelled documents.

A pair's hash is the exclusive or of its words' hashes, so a word that follows
itself always falls in the same bucket, whatever the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.texts import WordTable, chunks, per_text, words

BUCKET_BITS, DIM, GRAMS = 18, 8, (1, 2, 3, 4)
#: Labelled documents that the model is fitted on, at most; they are drawn evenly by a hash of doc_id.
FIT_DOCUMENTS = 12_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes * MULTIPLIER >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def word_features(new: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word and its character n-grams; the number by word; the word's own hash."""
    if not new:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    texts = [w.decode("utf-8") for w in new]
    sizes = np.array([len(t) for t in texts]) + 2
    points = np.frombuffer("".join(f"<{t}>" for t in texts).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(new)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(points))
    rolled, found, owners = np.zeros(len(points), dtype=np.uint64), [], []
    for size in range(1, max(GRAMS) + 1):
        rolled[: len(points) - size + 1] = rolled[: len(points) - size + 1] * MULTIPLIER + points[size - 1 :]
        if size in GRAMS:
            whole = left >= size
            found.append(rolled[whole] ^ rolled[whole] >> np.uint64(29))
            owners.append(owner[whole])
    power = np.cumprod(np.full(int(sizes.max()), MULTIPLIER, dtype=np.uint64))
    hashes = np.add.reduceat(points * power[left - 1], np.cumsum(sizes) - sizes)
    hashes ^= hashes >> np.uint64(31)
    own = np.concatenate([*owners, np.arange(len(new))])
    order = np.argsort(own, kind="stable")
    return _buckets(np.concatenate([*found, hashes]))[order], np.bincount(own, minlength=len(new)), hashes


def pair_buckets(hashes: np.ndarray) -> np.ndarray:
    return _buckets(hashes[1:] ^ hashes[:-1])


def text_features(texts: list[str | None], table: WordTable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different buckets of each text and their shares of its features."""
    for rows in table.number([words(t) for t in texts]):
        found = np.concatenate([table.values(rows), pair_buckets(table.figures[rows])])
        buckets, times = np.unique(found, return_counts=True)
        yield buckets, (times / max(1, len(found))).astype(np.float32)


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 8, rate: float = 0.3, seed: int = 7) -> np.ndarray:
    """Train vectors and outputs; returns what each bucket adds to the log-odds of class 1, then the constant."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIM)).astype(np.float32)
    outputs, constant = rng.normal(0, 0.5, (DIM, 2)).astype(np.float32), np.zeros(2, dtype=np.float32)
    steps = epochs * len(examples)
    for step, i in enumerate(np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)]) if steps else []):
        buckets, shares = examples[i]
        own = vectors[buckets]
        mean = shares @ own
        odds = mean @ outputs + constant
        slope = np.exp(odds - odds.max())
        slope /= slope.sum()
        slope[labels[i]] -= 1
        slope *= rate * (1 - step / steps)
        change = outputs @ slope
        outputs -= np.outer(mean, slope)
        constant -= 0.1 * slope
        vectors[buckets] = own - np.outer(shares * min(len(shares), 400), change)
    return np.append(vectors @ (outputs[:, 1] - outputs[:, 0]), constant[1] - constant[0]).astype(np.float32)


def trained(labelled: DataFrame, most: int = FIT_DOCUMENTS) -> np.ndarray:
    """The model fitted on up to ``most`` rows of ``labelled`` (``doc_id``, ``text``, ``label``).

    Without labelled rows it gives every text even odds.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, examples, labels = WordTable(word_features), [], []
        for batch in batches:
            labels += batch["label"].tolist()
            for part in chunks(batch["text"]):
                examples += text_features(part, table)
        if labels:
            yield pd.DataFrame({"weights": [fit(examples, np.array(labels, dtype=np.int64)).tobytes()]})

    fitted = labelled.select("text", "label").repartition(1).mapInPandas(learn, "weights binary").first()
    return np.frombuffer(fitted["weights"], dtype=np.float32) if fitted else np.zeros((1 << BUCKET_BITS) + 1, dtype=np.float32)


def scores(text: Column, weights: np.ndarray) -> Column:
    """Probability of class 1 for each whole text; a text without words gets the constant's."""

    def prepare():
        def weigh(new: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Hash of each word; what its own features add, and their number."""
            buckets, sizes, hashes = word_features(new)
            sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
            ends = np.cumsum(sizes)
            return hashes, np.ones(len(new), dtype=np.int64), np.stack([sums[ends] - sums[ends - sizes], sizes], axis=1)

        table = WordTable(weigh)

        def score(texts: list[str | None]) -> list[tuple]:
            out = []
            for rows in table.number([words(t) for t in texts]):
                total, n = table.figures[rows].sum(axis=0)
                pairs = weights[pair_buckets(table.flat[rows])]
                mean = (total + pairs.sum(dtype=np.float64)) / max(1.0, n + len(pairs))
                out.append((float(1 / (1 + np.exp(-np.clip(mean + weights[-1], -30, 30)))),))
            return out

        return score

    return per_text("score double", prepare)(text)["score"]
