"""Quality rules on tokeniser fertility.

Text that a public vocabulary was made for splits into few, varied tokens.
Symbol noise, broken encodings and repeated words split into many short ones,
fall back to bytes or use few different tokens. Each document is measured as

- characters per token,
- the share of tokens that are only bytes of a character, to which the
  vocabulary falls back where it has no token for the whole,
- the entropy of its tokens, as a share of the most that so many could have,
  averaged over windows of one size, as this share falls with length in any text,

and is rejected if a measure leaves the band of its language or script. Each word is
encoded with the space before it, so a word's tokens are the same everywhere
and are looked up once per task for all its copies.
"""

from __future__ import annotations

import base64
import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.texts import SPACES, WordTable, per_text, split_encoded, words

#: How the byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYMBOLS = "#*$%&|<>"
#: Tokens whose entropy is taken together.
WINDOW = 2000


class Band(NamedTuple):
    """Limits within which a document is kept; ends are inside."""

    least_chars: float
    most_chars: float
    most_byte_share: float
    least_entropy: float


#: Bands by language, or by the script of most letters for other languages. Scripts with many characters have fewer of them in a token.
BANDS = {
    "en": Band(1.9, 12.0, 0.10, 0.45),
    "de": Band(1.9, 12.0, 0.10, 0.45),
    "es": Band(1.75, 12.0, 0.10, 0.45),
    "fr": Band(1.65, 12.0, 0.10, 0.45),
    "latin": Band(1.6, 12.0, 0.15, 0.40),
    "other_alphabet": Band(0.8, 12.0, 0.30, 0.40),
    "ideographic": Band(0.4, 4.0, 0.60, 0.40),
}

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, chars_per_token double, byte_share double, token_entropy double"
)


def script_of(text: str) -> str:
    """Script of most letters, judged by code point ranges; text without letters counts as latin."""
    if text.isascii():
        return "latin"
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    ideographic = int(((points >= 0x2E80) & (points < 0xE000)).sum())
    latin = int((((points | 0x20) >= 0x61) & ((points | 0x20) <= 0x7A) | (points >= 0xC0) & (points < 0x250)).sum())
    other = int(((points >= 0x370) & (points < 0x2000)).sum())
    return max((latin, "latin"), (other, "other_alphabet"), (ideographic, "ideographic"), key=lambda x: x[0])[1]


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    return sum(n - 1 for line, n in Counter(lines).items() if n > 1 and line.strip(SPACES))


def repeated_words(rows: np.ndarray) -> int:
    """Words that lie in a three-word window found at least twice; words are given by number."""
    if len(rows) < 4:
        return 0
    marks = np.sort(rows[:-2] * 0x1E3779B97F4A7C15 + rows[1:-1] * 0x3F58476D1CE4E5B9 + rows[2:])
    if (marks[1:] != marks[:-1]).all():  # equal windows have equal marks
        return 0
    pairs = np.unique(rows[:-1] << 32 | rows[1:], return_inverse=True)[1]
    windows, times = np.unique(pairs[:-1] << 32 | rows[2:], return_inverse=True, return_counts=True)[1:]
    again = times[windows] > 1
    covered = np.zeros(len(rows), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def entropy_share(tokens: np.ndarray, window: int = WINDOW) -> float:
    """Entropy of the token distribution over that of equally many different tokens; 1 for one token or none.

    Of more than ``window`` tokens it is the mean over consecutive windows. The
    last one also has ``window`` tokens, but counts by those that are new in it.
    """
    size = min(len(tokens), window)
    if size < 2:
        return 1.0
    whole, rest = divmod(len(tokens), size)
    parts = tokens[: whole * size].reshape(whole, size)
    weights = np.full(whole, size)
    if rest:
        parts, weights = np.vstack([parts, tokens[-size:]]), np.append(weights, rest)
    ordered = np.sort(parts, axis=1)
    opens = np.ones(ordered.shape, dtype=bool)
    opens[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
    first = np.flatnonzero(opens)
    counts = np.diff(np.append(first, opens.size))
    return 1.0 - float((counts * np.log2(counts) * weights[first // size]).sum()) / (len(tokens) * size * math.log2(size))


def measure_with(ranks: bytes):
    """The function that measures a list of texts, given a byte-level vocabulary's file contents."""
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    coder = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
    opens, partial = np.zeros((2, max(merges.values()) + 1), dtype=bool)
    for token, i in merges.items():
        opens[i] = token.startswith(b" ")
        partial[i] = "\ufffd" in token.decode("utf-8", "replace")

    def encode(new: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of each word; how many of them are parts of a character."""
        ids, sizes = split_encoded(new, lambda t: coder.encode_to_numpy(" " + t).astype(np.int64), opens)
        before, ends = np.concatenate([[0], np.cumsum(partial[ids])]), np.cumsum(sizes)
        return ids, sizes, before[ends] - before[ends - sizes]

    table = WordTable(encode)

    def measure(texts: list[str | None]) -> list[tuple]:
        found = [words(t) for t in texts]
        out = []
        for text, rows in zip(texts, table.number(found), strict=True):
            text = text or ""
            symbols = sum(map(text.count, SYMBOLS))
            if not len(rows):
                out.append((0, 0, symbols, 0, 0, "latin", None, None, None))
                continue
            chars = len(text) - sum(map(text.count, SPACES))
            ids = table.values(rows)
            out.append((
                len(rows), chars, symbols, repeated_lines(text), repeated_words(rows),
                script_of(text), chars / len(ids), float(table.figures[rows].sum()) / len(ids), entropy_share(ids),
            ))
        return out

    return measure


def within_band(m: Column, lang: Column, bands: dict[str, Band] = BANDS) -> Column:
    """Whether the measures ``m`` lie in the band of their language, else of their script; false without words."""
    own = F.when(lang.isin(*bands) & (m["script"] == "latin"), lang).otherwise(m["script"])
    inside = F.lit(False)
    for key, band in bands.items():
        inside = inside | (
            (own == key)
            & m["chars_per_token"].between(band.least_chars, band.most_chars)
            & (m["byte_share"] <= band.most_byte_share)
            & (m["token_entropy"] >= band.least_entropy)
        )
    return F.coalesce(inside, F.lit(False))


def fertility(text: Column, ranks: bytes) -> Column:
    """Struct of counts and fertility measures of each whole text.

    ``ranks`` holds a byte-level vocabulary: a token in base64 and its rank a
    line. Null and empty texts have zero counts and null measures.
    """
    return per_text(SCHEMA, lambda: measure_with(ranks))(text)


def fertility_verdicts(docs: DataFrame, ranks: bytes, least_words: int = 50, most_repeat_pct: int = 50) -> DataFrame:
    """``docs`` with one more column, the struct ``fertility``: the measures, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts under ``least_words`` words or with more
    than ``most_repeat_pct`` percent of words in repeated three-word windows.
    ``kept`` needs a text to pass that and the band of its language (column
    ``lang``) or script. Every input row gives one row. A column of ``docs``
    that has the struct's name is replaced.
    """
    m = F.col("fertility")
    failed = (m["n_words"] < least_words) | (m["n_repeat_words"] * 100 > m["n_words"] * most_repeat_pct)
    return docs.withColumn("fertility", fertility(F.col("text"), ranks)).withColumn(
        "fertility", m.withField("base_failed", failed).withField("kept", ~failed & within_band(m, F.col("lang")))
    )
