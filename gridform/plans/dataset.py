"""Prepare the stored training table: label, order, split and encode the processed entries.

One table holds every split, with keys, ``row_idx``, ``split``, the label and
the nine model inputs in every row, so features and labels never depend on
row position. The circuit vocabulary is learned from training rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.operators import dataset as ds
from gridform.operators import form

PREPARED_COLUMNS = [
    "event_id",
    "driver_number",
    "row_idx",
    "split",
    "is_podium",
    *ds.MODEL_INPUTS,
    "circuit_slot",
]


@dataclass
class Prepared:
    """The prepared table and its circuit vocabulary (names in slot order)."""

    table: DataFrame
    vocabulary: DataFrame
    circuits: list[str]


def split_entries(entries: DataFrame, train_end: float = 1200, val_end: float = 1550, by_race: bool = False) -> DataFrame:
    """Entries with ``row_idx``, ``split`` and ``is_podium``."""
    indexed = ds.chronological_order(entries)
    splitter = ds.race_boundary_split if by_race else ds.chronological_split
    return ds.with_podium_label(splitter(indexed, train_end, val_end))


def prepare_dataset(
    entries: DataFrame,
    train_end: float = 1200,
    val_end: float = 1550,
    leak_free: bool = False,
    by_race: bool = False,
) -> Prepared:
    """Label, order, split and encode entries into the training table.

    With ``leak_free`` the model inputs are the features that use only
    earlier races (for model training and scoring); otherwise the rolling
    features include the current race.
    """
    split = split_entries(entries, train_end, val_end, by_race)
    feats = form.leak_free_features(entries) if leak_free else form.build_features(entries)
    inputs = feats.select("event_id", "driver_number", *[F.col(c).cast("double").alias(c) for c in ds.MODEL_INPUTS])
    vocab = ds.circuit_vocabulary(split)
    circuits = [r["circuit_name"] for r in vocab.orderBy("circuit_slot").collect()]
    table = ds.encode_circuit(split.select("event_id", "driver_number", "row_idx", "split", "is_podium", "circuit_name"), vocab)
    table = table.join(inputs, ["event_id", "driver_number"]).select(*PREPARED_COLUMNS)
    return Prepared(table=table, vocabulary=vocab, circuits=circuits)


def store_prepared(prepared: Prepared, path: str) -> None:
    """Write the training table partitioned by split, replacing what was there."""
    prepared.table.write.mode("overwrite").partitionBy("split").parquet(path)
