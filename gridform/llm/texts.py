"""Helpers shared by the text operators: word splitting, spans and per-text UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\x0b\x0c\r"
#: Texts are measured together until they hold so many characters.
CHUNK_CHARS = 1_500_000


def words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space; null has none."""
    return text.encode("utf-8").split() if text else []


def chunks(texts: Sequence[str | None], most: int = CHUNK_CHARS) -> Iterator[list[str | None]]:
    """Consecutive runs of ``texts`` of about ``most`` characters; a longer text is whole and alone."""
    part, chars = [], 0
    for text in texts:
        if part and chars + len(text or "") > most:
            yield part
            part, chars = [], 0
        part.append(text)
        chars += len(text or "")
    if part:
        yield part


def per_text(schema: str, prepare: Callable[[], Callable[[list[str | None]], Sequence[tuple]]]):
    """A pandas UDF from a text column to a struct of ``schema``.

    ``prepare`` runs once per task, so tables are built once. It returns the
    function that turns a list of texts (or None) into one tuple of the
    struct's fields for each.
    """
    names = T.StructType.fromDDL(schema).names

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        measure = prepare()
        for texts in batches:
            for part in chunks(texts):
                rows = measure(part)
                yield pd.DataFrame({n: pd.Series([r[i] for r in rows], dtype=object) for i, n in enumerate(names)})

    apply.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(apply, schema)


class WordTable:
    """Values by word, computed once for all copies of a word that a task meets.

    ``compute`` gets a list of new words and returns the values of each word in
    turn (``flat``), the number of values of each word (``sizes``) and a matrix
    with one row of further figures a word (``figures``). The table starts anew
    at ``limit`` words, so that memory stays bounded.
    """

    def __init__(self, compute: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]], limit: int = 200_000):
        self.compute, self.limit = compute, limit
        self.index: dict[bytes, int] = {}
        self.flat, self.sizes, self.figures = compute([])
        self.starts = np.zeros(0, dtype=np.int64)

    def number(self, found: list[list[bytes]]) -> list[np.ndarray]:
        """Row numbers in this table of the words of several texts; valid until the next call."""
        if len(self.index) > self.limit:
            self.index = {}
            self.flat, self.sizes, self.figures = self.compute([])
        rows = self._rows(found)
        missing = [np.flatnonzero(r < 0) for r in rows]
        new = list({w[i] for w, at in zip(found, missing, strict=True) for i in at.tolist()})
        if new:
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
            more = self.compute(new)
            self.flat, self.sizes, self.figures = (np.concatenate(x) for x in zip((self.flat, self.sizes, self.figures), more, strict=True))
            self.starts = np.cumsum(self.sizes) - self.sizes
            for own, r, at in zip(found, rows, missing, strict=True):
                r[at] = [self.index[own[i]] for i in at.tolist()]
        return rows

    def _rows(self, found: list[list[bytes]]) -> list[np.ndarray]:
        return [np.fromiter(map(self.index.get, w, repeat(-1)), dtype=np.int64, count=len(w)) for w in found]

    def values(self, rows: np.ndarray) -> np.ndarray:
        """The values of the words in these rows, one word after the other."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.flat[np.repeat(self.starts[rows] - ends + sizes, sizes) + np.arange(total)]


def split_encoded(new: list[bytes], encode: Callable[[str], np.ndarray], opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of each word, encoded in one go with a space before each.

    ``opens`` marks the ids that start with a space. Where they don't tell the
    words apart, as with exotic white space inside words, each is encoded alone.
    """
    if not new:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    ids = encode(b" ".join(new).decode("utf-8"))
    starts = np.flatnonzero(opens[ids])
    if len(starts) == len(new) and starts[0] == 0:
        return ids, np.diff(np.append(starts, len(ids)))
    if len(new) == 1:
        return ids, np.array([len(ids)])
    half = len(new) // 2
    parts = [split_encoded(part, encode, opens) for part in (new[:half], new[half:])]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def without_spans(text: str, spans: Sequence[tuple[int, int, str]]) -> str:
    """``text`` with each (start, end, replacement) applied; spans are sorted and disjoint."""
    parts, at = [], 0
    for start, end, new in spans:
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]])


def hide_columns(docs: DataFrame, needed: Sequence[str]) -> DataFrame:
    """``docs`` with plain names for all columns but the ``needed`` ones, so that none clashes with an operator's own."""
    return docs.toDF(*[c if c in needed else f"own_{i}" for i, c in enumerate(docs.columns)])
