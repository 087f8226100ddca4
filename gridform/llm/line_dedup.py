"""Removal of lines and sentences that repeat anywhere in the corpus.

A text is cut into units after line breaks and sentence ends. A unit's digest
covers its words in lower case, or the last ``least_words`` words up to its
end if it is shorter, so a short sentence only counts as repeated within a
longer repeated passage. A whole line counts as repeated by its own words,
however few they are. The occurrence in the smallest doc_id, then the first
in its text, stays; all others are removed, with their places in the original
text on record.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.llm.texts import hide_columns, per_text, without_spans
from gridform.session import reliable_checkpoint

#: Digests with more than one in so many of all repeats are looked up by broadcast; there are fewer than this.
FREQUENT = 20_000
BREAK = re.compile(r"(?:\n|(?<=[.!?]) )[ \n]*+")


def _digest(words: list[bytes], before: bytes = b"") -> tuple[int, int]:
    digest = xxhash.xxh3_128_intdigest(before + b" ".join(words))
    return (digest >> 64) - 2**63, (digest & (2**64 - 1)) - 2**63


def unit_digests(text: str | None, least_words: int) -> list[tuple[int, int, int, int]]:
    """(high, low, start, end) of each unit and line: its digest and its characters, the white space after it included.

    A line that opens with ``least_words`` words or more in one unit has no
    digest of its own, as those of its units depend on nothing before it.
    """
    text = text or ""
    out, found, line, start, line_start, short = [], [], [], 0, 0, False
    for end, ends_line in [*((m.end(), "\n" in m[0]) for m in BREAK.finditer(text)), (len(text), True)]:
        own = text[start:end].lower().encode("utf-8").split()
        found = [*found[-least_words:], *own]
        if own and len(found) >= least_words:
            out.append((*_digest(found[-max(least_words, len(own)) :]), start, end))
        if own and not line:
            short = len(own) < least_words
        line += own
        start = end
        if ends_line:
            if line and short:
                out.append((*_digest(line, b"\n"), line_start, end))  # never equal to a unit's
            line, line_start = [], end
    return out


def repeated_units(docs: DataFrame, least_words: int = 10) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``removed`` of the texts that lose something.

    ``removed`` is an array of (start, end, first_doc_id) without overlaps: a
    repeated line stands for the repeated units in it. A repeated unit's first
    occurrence is found by grouping digests, so a passage that very many texts
    share is counted where it is read and never gathered.
    """
    digests = per_text("units array<struct<high: long, low: long, start: int, end: int>>", lambda: lambda texts: [(unit_digests(t, least_words),) for t in texts])
    units = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(digests(F.col("text"))["units"]).alias("u")).select("doc_id", "text_hash", "u.*")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "start")
    firsts = reliable_checkpoint(units.groupBy("high", "low").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1"))
    before = Window.partitionBy("doc_id", "text_hash").orderBy("start", F.desc("end"), "first_doc_id").rowsBetween(Window.unboundedPreceding, -1)  # one text
    return (
        with_first(units, firsts)
        .where(~F.col("first").eqNullSafe(place))
        .select("doc_id", "text_hash", "start", "end", F.col("first.doc_id").alias("first_doc_id"))
        .withColumn("reached", F.max("end").over(before))
        .where("reached IS NULL OR start >= reached")
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end", "first_doc_id"))).alias("removed"))
    )


def with_first(units: DataFrame, firsts: DataFrame) -> DataFrame:
    """The repeated ``units`` with the first occurrence of their digest.

    A digest with more than one in ``FREQUENT`` of all repeats is looked up where
    the units are read, which bounds that table. Its units then carry a key of
    their own into the join, so that no task gathers them.
    """
    total = firsts.agg(F.sum("times")).first()[0] or 0
    often = firsts.where(F.col("times") * FREQUENT > total).select("high", "low", F.col("first").alias("known"))
    seldom = firsts.where(F.col("times") * FREQUENT <= total).select(F.col("high").alias("key"), F.col("low").alias("rest"), "first")
    looked_up = units.join(F.broadcast(often), ["high", "low"], "left")
    scattered = F.xxhash64("doc_id", "text_hash", "start", "end")
    keyed = looked_up.withColumn("key", F.when(F.col("known").isNull(), F.col("high")).otherwise(scattered)).withColumn("rest", F.when(F.col("known").isNull(), F.col("low")))
    return keyed.join(seldom, ["key", "rest"], "left").withColumn("first", F.coalesce("known", "first")).where("first IS NOT NULL")


def without_repeats(docs: DataFrame, least_words: int = 10) -> DataFrame:
    """``docs`` with repeated units taken out of ``text`` and one more column, ``removed``.

    ``removed`` has the original places and the doc_id that keeps the unit; it
    is empty for a text that stays whole. Null texts stay null. Rows that
    repeat doc_id and text count as one row, and both lose the same. A column
    of ``docs`` named ``removed`` is replaced.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([t if r is None or not len(r) else without_spans(t, [(s["start"], s["end"], "") for s in r]) for t, r in zip(texts, removed, strict=True)], dtype=object)

    found = repeated_units(docs, least_words).withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    none = F.array().cast(found.schema["removed"].dataType)
    rest = docs.drop("removed")
    own = hide_columns(rest, ["doc_id", "text"])
    same = own["doc_id"].eqNullSafe(found["_doc_id"]) & (F.xxhash64(own["text"]) == found["_text_hash"])
    joined = own.join(found, same, "left").withColumn("text", cut("text", "removed"))
    return joined.withColumn("removed", F.coalesce("removed", none)).select(*own.columns, "removed").toDF(*rest.columns, "removed")
