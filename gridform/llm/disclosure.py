"""Personal data, and the terms nearby that would give it away.

Patterns find the protected entities: e-mail and network addresses, card and
phone numbers, credentials. Removing an entity is not enough if a term beside
it appears with hardly anything else. The corpus tells how strongly a term
reveals an entity: with P(e|t) the share of a term's occurrences that stand in
an entity's contexts, a reader who sees the term still lacks -log2 P(e|t) bits to
name the entity. Terms that leave fewer bits than a threshold are generalised to
their kind of word, those that leave fewer than a lower one are removed, within
the contexts of that entity. The measure doesn't depend on the corpus's size.

Most entities have one or two contexts, so P(e|t) is estimated from few
occurrences: each term counts as seen ``prior_weight`` times more, beside the
entity as often as any word is. A term seen once, beside an entity, is thereby
generalised, and one that keeps standing there is removed. Copies of one
passage are the same context, so they count once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.decontaminate import WORD, phrase_words
from gridform.llm.texts import chunks, per_text, without_spans
from gridform.session import reliable_checkpoint

KINDS = ["email", "ip", "card", "phone"]
#: Characters on either side of an entity that are its context.
CONTEXT = 80

# A run of address characters or digits without the rest of the pattern is
# passed in one step, so that long runs take linear time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(?:(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))?")
IP = re.compile(r"([0-9]++)(?:\.([0-9]+)\.([0-9]+)\.([0-9]+))?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SECRET = re.compile(r"(?i:token|secret|password|passwd|api[_-]?key)[ ]?[=:][ ]?\"?([A-Za-z0-9+/_-]{16,})")

SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int>>, "
    "contexts array<struct<entity: long, context: long, term: long, start: int, end: int>>"
)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_byte(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") < 256


def _is_card(text: str) -> bool:
    """16 to 19 digits whose weighted sum ends in 0 (Luhn)."""
    digits = [int(c) for c in reversed(_digits(text))]
    return 16 <= len(digits) <= 19 and sum(digits[::2] + [2 * d - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def protected_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all protected entities by kind, then start, in code points."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in EMAIL.finditer(text) if m[1]]
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if m[2] and all(map(_is_byte, m.groups()))]
        found += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 16 and _is_card(m[0])]
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    if "=" in text or ":" in text:
        found += [("secret", *m.span(1)) for m in SECRET.finditer(text)]
    return found


def _hash(text: str | bytes) -> int:
    value = xxhash.xxh64_intdigest(text)
    return value - 2**64 if value >= 2**63 else value


def contexts(text: str, spans: list[tuple[str, int, int]], reach: int = CONTEXT) -> list[tuple[int, int, int, int, int]]:
    """(entity, context, term, start, end) of each word near an entity that no entity touches."""
    taken = sorted((a, b) for _, a, b in spans)
    out = []
    for kind, start, end in spans:
        entity = _hash(f"{kind}:{text[start:end].lower()}")
        near = []
        for low, high in ((max(0, start - reach), start), (end, min(len(text), end + reach))):
            at = [m.span() for m in WORD.finditer(text, low, high)]
            near += [(a, b) for a, b in at if (a > low or low in (0, end)) and (b < high or high in (start, len(text)))]
        own = [(a, b) for a, b in near if not any(a < y and x < b for x, y in taken if x < end + reach and y > start - reach)]
        lowered = [b"".join(phrase_words(text[a:b])) for a, b in own]
        context = _hash(b" ".join(lowered))
        out += [(entity, context, _hash(w), a, b) for w, (a, b) in zip(lowered, own, strict=True)]
    return out


def _scan(texts: list[str | None]) -> list[tuple]:
    found = [protected_spans(t or "") for t in texts]
    return [(spans, contexts(t or "", spans) if spans else []) for t, spans in zip(texts, found, strict=True)]


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash and count of each word of each chunk of texts."""
    for batch in batches:
        for part in chunks(batch["text"]):
            times = Counter()
            for text in part:
                times.update(phrase_words(text))
            yield pd.DataFrame({"term": np.array([_hash(w) for w in times], dtype=np.int64), "n": np.array(list(times.values()), dtype=np.int64)})


def revealing_terms(near: DataFrame, words: DataFrame, generalise: float, remove: float, prior_weight: float) -> DataFrame:
    """``entity``, ``term``, ``bits_left`` and ``action`` of the terms that reveal an entity.

    ``near`` has a row for each word near an entity, ``words`` the corpus count
    ``n`` of each term; both by hash.
    """
    different = near.groupBy("entity", "context", "term").agg(F.count("*").alias("copies"))
    pairs = different.groupBy("entity", "term").agg(F.count("*").alias("together"), F.sum("copies").alias("beside"))
    entities = near.select("entity", "context").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    total = words.agg(F.sum("n").alias("total"))
    prior = F.col("n_entity") / F.col("total")
    elsewhere = F.greatest(F.lit(0), F.col("n") - F.col("beside"))
    share = (F.col("together") + prior_weight * prior) / (F.col("together") + elsewhere + prior_weight)
    return (
        pairs.join(entities, "entity").join(words, "term").join(F.broadcast(total))  # total is one row
        .withColumn("bits_left", -F.log2(share))
        .where(F.col("bits_left") <= generalise)
        .select("entity", "term", "bits_left", F.when(F.col("bits_left") <= remove, "removed").otherwise("generalised").alias("action"))
    )


def private_spans(docs: DataFrame, generalise: float = 2.2, remove: float = 0.66, prior_weight: float = 1.0) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` of every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` is an array of (kind, start, end): the entities by kind, then the
    revealing terms with the kinds ``generalised`` and ``removed``. Null and
    empty texts have none. Repeated rows are kept.
    """
    key = F.xxhash64("text").alias("text_hash")
    scanned = reliable_checkpoint(
        docs.select("doc_id", key, per_text(SCHEMA, lambda: _scan)(F.col("text")).alias("s")).select("doc_id", "text_hash", "s.spans", "s.contexts")
    )
    near = scanned.where(F.size("contexts") > 0).select("doc_id", "text_hash", F.explode("contexts").alias("c")).select("doc_id", "text_hash", "c.*")
    words = docs.select("text").mapInPandas(_word_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    terms = revealing_terms(near, reliable_checkpoint(words), generalise, remove, prior_weight)
    more = (
        near.join(terms, ["entity", "term"])
        .groupBy("text_hash", "start", "end").agg(F.max("action").alias("kind"))
        .groupBy("text_hash").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("more"))
    )
    # A table of its own, so that a text with very many copies can be split in the join.
    return scanned.join(reliable_checkpoint(more), "text_hash", "left").select(
        "doc_id", "text_hash", F.concat("spans", F.coalesce("more", F.array().cast("array<struct<kind:string,start:int,end:int>>"))).alias("spans")
    )


def word_kind(word: str) -> str:
    """What a revealing term is generalised to."""
    return "[number]" if any(c.isdigit() for c in word) else "[name]" if word[:1].isupper() else "[word]"


def redacted(text: str | None, spans: list) -> str | None:
    """``text`` with entities replaced by their kind and revealing terms generalised or removed; overlaps go as one."""
    merged: list[list] = []
    for kind, start, end in sorted(((s["kind"], s["start"], s["end"]) for s in spans), key=lambda s: (s[1], -s[2])):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            new = {"removed": "", "generalised": word_kind(text[start:end])}.get(kind, f"[{kind}]")
            merged.append([start, end, new])
    return without_spans(text, merged)


def sanitised(docs: DataFrame, **thresholds) -> DataFrame:
    """``docs`` with private data taken out of ``text``, and ``n_chars`` brought up to date where there is one.

    Every input row gives one row; texts without private data stay as they are.
    """
    spans = private_spans(docs, **thresholds).where(F.size("spans") > 0).select(F.col("text_hash").alias("_text_hash"), F.col("spans").alias("_spans"))

    @F.pandas_udf("string")
    def redact(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if s is None or not len(s) else redacted(t, list(s)) for t, s in zip(texts, found, strict=True)], dtype=object)

    joined = docs.withColumn("_text_hash", F.xxhash64("text")).join(reliable_checkpoint(spans.dropDuplicates(["_text_hash"])), "_text_hash", "left")
    clean = joined.withColumn("text", redact("text", "_spans"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def span_list(spans: Column) -> Column:
    """``kind:start:end``, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
