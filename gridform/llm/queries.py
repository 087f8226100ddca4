"""Corpus jobs over a folder of tables: each is a function of ``(spark, tables_dir)``.

They apply one operator each to the whole table and return its figures in a
compact form. Vocabulary files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.llm import (
    chat_events,
    decontaminate,
    disclosure,
    fertility,
    line_dedup,
    neighbour_forest,
    piece_transducer,
    simhash,
    subword_classifier,
    vector_codes,
    whitening,
    word_pieces,
)
from gridform.llm.texts import hide_columns
from gridform.session import reliable_checkpoint


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> bytes:
    """Contents of a vocabulary file, read where the job is planned and sent to its tasks."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Tokeniser-fertility verdicts with the vocabulary for many languages."""
    return fertility.fertility_verdicts(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))


def tokeniser_fertility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the length, repetition and tokeniser-fertility rules, and their measures."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality_verdicts(docs).select("doc_id", "fertility.*")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 13-word windows of benchmark items, and of which."""
    docs, benchmark = _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark")
    c = F.col("contamination")
    return decontaminate.contamination(docs, benchmark).select(
        "doc_id", c["n_words"].alias("n_words"), c["n_hit"].alias("n_hit"),
        F.size(c["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(c["items"], ","), 256).alias("items_sha256"),
        c["contaminated"].alias("contaminated"),
    )


def chat_formatting(conversations: DataFrame) -> DataFrame:
    """Size and digests of every formatted conversation, read back from the formatted text."""
    made = chat_events.formatted(chat_events.final_messages(chat_events.whole_turns(conversations)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        made.withColumn("turns", chat_events.parsed_turns(F.col("formatted")))
        .withColumn("loss", chat_events.loss_text(F.col("parts")))
        .select(
            "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document and the terms beside it that would give it away."""
    found = disclosure.private_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(disclosure.KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in disclosure.KINDS]
    return found.select("doc_id", *counts, F.sha2(disclosure.span_list(base), 256).alias("base_sha256"), disclosure.span_list(F.col("spans")).alias("spans"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier document or place has."""
    return line_dedup.without_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def word_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of words and of greedy word pieces of every document."""
    pieces = word_pieces.vocabulary_pieces(vocabulary("piece_bpe_32k.model"))
    return _table(spark, tables_dir, "documents").select("doc_id", word_pieces.piece_counts(F.col("text"), pieces).alias("c")).select("doc_id", "c.*")


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its exact text."""
    return encode_pieces(spark, _table(spark, tables_dir, "documents").select("doc_id", "text"), tables_dir).drop("text")


def _remainder(doc_id: str, divisor: int):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from three quarters of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("label"))
    chosen = labels.where(_remainder("doc_id", 4) != 2).orderBy(F.xxhash64("doc_id"), "doc_id").limit(subword_classifier.FIT_DOCUMENTS)
    weights = subword_classifier.trained(docs.join(F.broadcast(chosen), "doc_id"))  # at most FIT_DOCUMENTS ids
    score = subword_classifier.scores(F.col("text"), weights)
    return docs.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0)
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector, by cosine."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbour_forest.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as eight codebook entries, with its error and that of all vectors of its label."""
    codes, books = vector_codes.coded(_table(spark, tables_dir, "embeddings"), ["label"])
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    # A table of its own, so that a label with most of the rows can be split in the join.
    joined = codes.join(reliable_checkpoint(errors), F.col("label").eqNullSafe(F.col("of")))
    digits = F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
    return joined.select("vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the first four principal components, scaled to variance 1."""
    return whitening.whitened(_table(spark, tables_dir, "embeddings"), most=4)


# ------------------------------------------------------------------ stages of the corpus pipeline


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    own = hide_columns(docs, ["text", "lang"])
    return quality_verdicts(own).where("fertility.kept").select(*own.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id."""
    return simhash.one_of_each_group(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that don't repeat benchmark items in a word of twenty or more."""
    own = hide_columns(docs, ["text"])
    found = decontaminate.contamination(own, _table(spark, tables_dir, "benchmark"))
    return found.where("NOT contamination.contaminated").select(*own.columns).toDF(*docs.columns)


def sanitise_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it taken out of their texts."""
    return disclosure.sanitised(hide_columns(docs, ["doc_id", "text", "n_chars"])).toDF(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with the piece ids of their texts (``pieces``) and whether these decode exactly (``exact``).

    Columns that have these names already are replaced.
    """
    rest = docs.drop("pieces", "exact")
    own = hide_columns(rest, ["text"])
    found = piece_transducer.encoded(F.col("text"), vocabulary("piece_bpe_32k.model"))
    return own.withColumn("encoded", found).select(*own.columns, "encoded.*").toDF(*rest.columns, "pieces", "exact")
