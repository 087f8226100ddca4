"""Benchmark decontamination by exact phrase search in an index of each training shard.

Benchmark items are cut into windows of consecutive words; an item shorter
than a window is one phrase. Each shard of documents gets an FM-index: phrases
are searched backwards through its ranks, all at once, and located by sampled
suffix positions. The words that any occurrence covers are merged to removal
spans.

Only runs of benchmark words can hold a phrase, so words that no benchmark
item has end a run, and runs shorter than the shortest phrase stay out of the
index. No occurrence is lost by that. Benchmarks of any size are searched in
blocks of bounded size, so no task holds a whole large one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.fm_index import FMIndex
from gridform.llm.texts import per_text

#: Lower-cases A-Z; every other ASCII character but digits and a-z separates words.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Benchmark words searched at once.
BLOCK_WORDS = 1_000_000

SCHEMA = (
    "n_words long, items array<string>, "
    "spans array<struct<first_word: int, end_word: int, start: int, end: int>>"
)


def phrase_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8").translate(TO_WORDS).split() if text else []


class Phrases:
    """Different phrases of some benchmark items, and the items that each comes from."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.words: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in phrase_words(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[at : at + window]), set()).add(item)
        self.owners = list(owners.values())
        self.sizes = np.array([len(p) for p in owners], dtype=np.int64)
        self.rows = np.zeros((len(owners), window), dtype=np.int64)
        for row, phrase in zip(self.rows, owners, strict=True):
            row[window - len(phrase) :] = phrase

    def find(self, texts: list[str | None]) -> list[tuple]:
        """Word count, items found and merged spans of each text of a shard."""
        split = [phrase_words(t) for t in texts]
        counts = np.array([len(w) for w in split], dtype=np.int64)
        if not len(self.sizes) or not counts.sum():
            return [(n, [], []) for n in counts.tolist()]
        numbers = np.zeros(int(counts.sum()) + len(counts), dtype=np.int64)  # a 0 after each text
        firsts = np.cumsum(counts + 1) - counts - 1
        for at, own in zip(firsts.tolist(), split, strict=True):
            numbers[at : at + len(own)] = np.fromiter(map(self.words.get, own, repeat(0)), dtype=np.int64, count=len(own))
        ends = np.flatnonzero(numbers == 0)
        lengths = np.diff(ends, prepend=-1) - 1
        long = lengths >= self.sizes.min()
        if not long.any():
            return [(n, [], []) for n in counts.tolist()]
        sizes = lengths[long] + 1  # each run with its closing 0
        places = np.repeat(ends[long] - np.cumsum(sizes) + 1, sizes) + np.arange(int(sizes.sum()))
        index = FMIndex(numbers[places])
        start, end = index.search(self.rows, self.sizes)
        times = end - start
        which = np.repeat(np.arange(len(times)), times)
        found = np.repeat(start - np.cumsum(times) + times, times) + np.arange(int(times.sum()))
        at = places[index.locate(found)]
        return self._merged(texts, counts, firsts, which, at)

    def _merged(self, texts, counts, firsts, which, at) -> list[tuple]:
        out = [(n, [], []) for n in counts.tolist()]
        owner = np.searchsorted(firsts, at, side="right") - 1
        order = np.lexsort((at, owner))
        for part in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1) if len(order) else []:
            doc = int(owner[part[0]])
            begin = at[part] - firsts[doc]
            until = np.maximum.accumulate(begin + self.sizes[which[part]])
            opens = np.flatnonzero(np.concatenate([[True], begin[1:] > until[:-1]]))
            pairs = zip(begin[opens].tolist(), until[np.append(opens[1:], len(part)) - 1].tolist(), strict=True)
            chars = [m.span() for m in WORD.finditer(texts[doc])]
            items = sorted(set().union(*(self.owners[i] for i in set(which[part].tolist()))))
            out[doc] = (out[doc][0], items, [(a, b, chars[a][0], chars[b - 1][1]) for a, b in pairs])
        return out


def benchmark_blocks(benchmark: DataFrame, window: int, block_words: int = BLOCK_WORDS) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of about ``block_words`` words, one in memory at a time."""
    block, size = [], 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").toLocalIterator():
        block.append((item[0] or "", item[1]))
        size += len(phrase_words(item[1]))
        if size >= block_words:
            yield Phrases(block, window)
            block, size = [], 0
    yield Phrases(block, window)


def covered_words(spans: Column) -> Column:
    """Number of words that lie in any span."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    step = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["end_word"] - F.greatest(s["first_word"], acc["upto"]))).alias("n"),
        F.greatest(acc["upto"], s["end_word"]).alias("upto"),
    )
    return F.aggregate(F.sort_array(spans), start, step)["n"].cast("long")


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``docs`` with one more column, the struct ``contamination``.

    Its fields: ``n_words``; ``items``, the sorted ids of benchmark items with
    a phrase in the text; ``spans``, what to remove, by word and by character;
    ``n_hit``, the words covered; ``contaminated``, whether at least one word
    in ``one_in`` is. Null and empty texts and an empty
    benchmark give no hits; a null item id counts as an empty one. Every input
    row gives one row.
    """
    spark = docs.sparkSession
    blocks = [spark.sparkContext.broadcast(b) for b in benchmark_blocks(benchmark, window, block_words)]
    found = [per_text(SCHEMA, lambda block=block: block.value.find)(F.col("text")) for block in blocks]
    names = [f"contamination_{i}" for i in range(len(found))]
    c = F.col("contamination")
    wide = docs.withColumns(dict(zip(names, found, strict=True)))
    merged = F.struct(
        F.col(names[0])["n_words"].alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in names])))).alias("items"),
        F.sort_array(F.flatten(F.array(*[F.col(n)["spans"] for n in names]))).alias("spans"),
    )
    hit = covered_words(c["spans"])
    return wide.withColumn("contamination", merged).drop(*names).withColumn("contamination", c.withField("n_hit", hit)).withColumn(
        "contamination", c.withField("contaminated", (c["n_hit"] > 0) & (c["n_hit"] * one_in >= c["n_words"]))
    )
