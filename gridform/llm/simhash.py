"""Near-duplicate detection with SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority vote of one bit of the text's
shingle hashes. Two texts link if their fingerprints differ in few bits.

Candidates come from tables of masked fingerprints. The masks are structured:
each bit position has a non-zero code of ``radius + 1`` bits, and there is a
table for every non-zero selector of that length, whose mask holds the
positions with an odd number of bits in common with it. Any ``radius``
positions leave some selector that none of them shows up in, so every pair
within the radius meets in at least one table, for certain.

Fingerprints are first reduced to different values, so a group of copies is
one value. A crowded table entry is divided by a second set of masks over the
positions that the first left free. What agrees in both can differ in few
positions, which bounds every entry. Within an entry only a spanning forest of
the links is emitted, never all pairs, and the links' connected components are
the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.components import components
from gridform.llm.texts import per_text
from gridform.session import reliable_checkpoint

BITS = 64
#: Table entries with more fingerprints than this are divided by further masks.
CROWDED = 2048


def fingerprint_of(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of one text as a signed 64-bit integer; 0 for a text without words."""
    found = text.encode("utf-8").lower().split() if text else []
    if not found:
        return 0
    last = max(1, len(found) - shingle_words + 1)
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, last, 1 << 16):
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(found[i : i + shingle_words]), seed) for i in range(at, min(last, at + (1 << 16)))],
            dtype=np.uint64,
        )
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > last, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Fingerprint of each whole text: lower-case A-Z, words between white space, shingles with repeats."""
    return per_text("bits long", lambda: lambda texts: [(fingerprint_of(t, shingle_words, seed),) for t in texts])(text)["bits"]


def covering_masks(radius: int, free: int = 2**BITS - 1) -> list[int]:
    """Masks over the ``free`` positions of which every ``radius`` positions miss at least one."""
    positions = [i for i in range(BITS) if free >> i & 1]
    codes = {p: k % (2 ** (radius + 1) - 1) + 1 for k, p in enumerate(positions)}
    return [sum(1 << p for p in positions if (codes[p] & selector).bit_count() % 2) for selector in range(1, 2 ** (radius + 1))]


def _signed(mask: int) -> int:
    return mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between fingerprints of one table entry."""
    links, left = [], values.view(np.uint64)  # signed numbers would be counted without their sign
    while len(left) > 1:
        wave, left = [left[0]], left[1:]
        while wave and len(left):
            a = wave.pop()
            near = np.bitwise_count(left ^ a) <= radius
            if near.any():
                found, left = left[near], left[~near]
                links += [(int(a.view(np.int64)), b) for b in found.view(np.int64).tolist()]
                wave.extend(found)
    return links


def fingerprint_links(values: DataFrame, radius: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Links (``a``, ``b``) that connect the same fingerprints as all pairs within ``radius`` bits do.

    ``values`` has one row for each different fingerprint (``bits``).
    """
    masks = covering_masks(radius)
    entry = F.explode(F.array(*[F.struct(F.lit(k).alias("t"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("key")) for k, m in enumerate(masks)]))
    tables = values.select("bits", entry.alias("e")).select("bits", "e.t", "e.key")
    sizes = tables.groupBy("t", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = tables.join(sizes, ["t", "key"])
    whole = F.array(F.struct(F.lit(-1).alias("t2"), F.lit(0).cast("long").alias("key2")))
    finer = F.array(*[
        F.array(*[F.struct(F.lit(k).alias("t2"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("key2")) for k, m in enumerate(covering_masks(radius, ~first & (2**BITS - 1)))])
        for first in masks
    ])
    groups = (
        shared.withColumn("f", F.explode(F.when(F.col("size") > crowded, F.get(finer, F.col("t"))).otherwise(whole)))
        .groupBy("t", "key", "f")
        .agg(F.collect_list("bits").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for members in batch["members"] for x in spanning_links(np.asarray(members, dtype=np.int64), radius)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return groups.mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, seed: int = 42, crowded: int = CROWDED) -> DataFrame:
    """``doc_id``, ``bits`` (fingerprint) and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest doc_id that links lead to, itself
    included. Null and empty texts have the fingerprint 0, which links like any
    other; repeated rows are kept. Rows without a doc_id are kept as well and
    don't count for the smallest.
    """
    marked = reliable_checkpoint(docs.select("doc_id", fingerprint(F.col("text"), shingle_words, seed).alias("bits")))
    values = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = components(fingerprint_links(values.select("bits"), radius, crowded))
    grouped = values.join(roots, values["bits"] == roots["node"], "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    firsts = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(firsts, "root").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def one_of_each_group(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its near-duplicate group, one row each.

    Rows without a doc_id can't be told apart by it and are all kept.
    """
    found = near_duplicates(docs, **settings)
    firsts = found.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))
