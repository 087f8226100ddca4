"""Training-table operators: time order, splits, folds, circuit vocabulary and feature alignment.

Row positions carry meaning in a time-ordered split, but Spark rows have no
order. ``chronological_order`` therefore numbers rows with the distributed
ordinal of ``operators.ordering`` (range partitioning plus per-partition
offsets), never with a window that has no partition key. Folds are derived
arithmetically from the position, so no row is paired with a fold table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.functions import podium_label
from gridform.operators.ordering import ordinals

TIME_ORDER = ["season", "round_no", "event_id", "driver_number"]

MODEL_INPUTS = [
    "avg_finish_l5",
    "recent_dnf_count_l5",
    "avg_racecraft_l22",
    "track_specialization_l22",
    "recent_car_pace_delta_l5",
    "team_avg_pace_delta_l22",
    "overall_reliability_rate_l22",
    "qualifying_gap_to_pole",
    "grid_position",
]

CIRCUIT_PREFIX = "Circuit_Name_"


def chronological_order(entries: DataFrame, order: Sequence[str] = TIME_ORDER) -> DataFrame:
    """Add ``row_idx``: the 0-based position of each entry in time order, without gaps."""
    return ordinals(entries, order, name="row_idx")


def _split_of(row_idx: Column, train_end: int, val_end: int) -> Column:
    return F.when(row_idx < train_end, "train").when(row_idx < val_end, "val").otherwise("test")


def resolve_offsets(indexed: DataFrame, train_end: float, val_end: float) -> tuple[int, int]:
    """Row offsets from either row counts (>= 1) or shares of all rows (< 1)."""
    if train_end < 1 or val_end < 1:
        n = indexed.count()
        train_end = int(train_end * n) if train_end < 1 else int(train_end)
        val_end = int(val_end * n) if val_end < 1 else int(val_end)
    return int(train_end), int(val_end)


def chronological_split(indexed: DataFrame, train_end: float = 1200, val_end: float = 1550) -> DataFrame:
    """Add ``split``: 'train' below ``train_end``, 'val' below ``val_end``, else 'test'.

    A race may be cut between splits; see ``race_boundary_split`` for cuts
    at race boundaries. Offsets below 1 are read as shares of the rows.
    """
    a, b = resolve_offsets(indexed, train_end, val_end)
    return indexed.withColumn("split", _split_of(F.col("row_idx"), a, b))


def race_boundary_split(indexed: DataFrame, train_end: float = 1200, val_end: float = 1550) -> DataFrame:
    """Add ``split`` so that each race takes the split of its first row: no race is cut."""
    a, b = resolve_offsets(indexed, train_end, val_end)
    first = indexed.groupBy("event_id").agg(F.min("row_idx").alias("_first_idx"))
    return (
        indexed.join(first, "event_id")
        .withColumn("split", _split_of(F.col("_first_idx"), a, b))
        .drop("_first_idx")
    )


def split_sizes(split_table: DataFrame) -> DataFrame:
    """Number of rows of each split."""
    return split_table.groupBy("split").agg(F.count(F.lit(1)).alias("n"))


def with_podium_label(df: DataFrame, k: int = 3) -> DataFrame:
    """Add ``is_podium``: 1 for a finish in places 1..k, else 0."""
    return df.withColumn("is_podium", podium_label("finish_position", k))


def union_train_val(split_table: DataFrame) -> DataFrame:
    """Training rows followed by validation rows, for tuning and the final fit."""
    return split_table.where(F.col("split").isin("train", "val"))


def class_balance(split_table: DataFrame, label: str = "is_podium") -> DataFrame:
    """Negatives, positives and their ratio over train plus validation (null without positives)."""
    tv = union_train_val(split_table)
    return tv.agg(
        F.count_if(F.col(label) == 0).alias("neg"),
        F.count_if(F.col(label) == 1).alias("pos"),
    ).select(
        "neg",
        "pos",
        F.when(F.col("pos") > 0, F.col("neg").cast("double") / F.col("pos").cast("double")).alias("ratio"),
    )


def time_series_folds(rows: DataFrame, n_folds: int = 5, order: str = "row_idx") -> DataFrame:
    """Expanding time-ordered folds: fold i tests a block of m rows and trains on all earlier rows.

    With positions p = 0..n-1 in ``order`` and m = n div (n_folds + 1), fold
    i tests p in [n-(n_folds-i)m, n-(n_folds-i)m+m). Each row's folds follow
    from p alone, so rows are exploded into their (fold, role) pairs without a
    join. Output: fold, role, the input columns and p.
    """
    positioned = ordinals(rows, [order], name="p")
    n = positioned.count()
    m = n // (n_folds + 1)
    if m == 0:
        return positioned.where(F.lit(False)).select(
            F.lit(0).alias("fold"), F.lit("train").alias("role"), *positioned.columns
        )
    p = F.col("p")
    first_test = n - n_folds * m
    # Train folds of row p: every fold i whose test block starts after p.
    first_train_fold = F.greatest(F.lit(0), F.floor((p - first_test) / F.lit(m)).cast("int") + 1)
    test_fold = F.when(p >= first_test, F.floor((p - first_test) / F.lit(m)).cast("int"))
    roles = F.concat(
        F.transform(
            F.sequence(first_train_fold, F.lit(n_folds - 1)),
            lambda i: F.struct(i.alias("fold"), F.lit("train").alias("role")),
        ),
        F.when(
            test_fold.isNotNull(),
            F.array(F.struct(test_fold.alias("fold"), F.lit("test").alias("role"))),
        ).otherwise(F.array().cast("array<struct<fold:int,role:string>>")),
    )
    member = F.when(first_train_fold <= n_folds - 1, roles).otherwise(
        F.when(test_fold.isNotNull(), F.array(F.struct(test_fold.alias("fold"), F.lit("test").alias("role"))))
    )
    out = positioned.select("*", F.explode(member).alias("_fr"))
    return out.select(F.col("_fr.fold").alias("fold"), F.col("_fr.role").alias("role"), *positioned.columns)


# ---------------------------------------------------------------- circuit encoding


def circuit_vocabulary(split_table: DataFrame, split: str = "train") -> DataFrame:
    """Distinct circuit names of one split, in code-point order, with their 0-based slot."""
    names = split_table.where(F.col("split") == split).select("circuit_name").distinct()
    return ordinals(names, ["circuit_name"], name="circuit_slot").withColumn(
        "circuit_slot", F.col("circuit_slot").cast("int")
    )


def encode_circuit(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``circuit_slot``: the circuit's position in the vocabulary, null when unseen."""
    return df.join(vocabulary, "circuit_name", "left")


def circuit_vector(slot: Column, n_circuits: int) -> Column:
    """Array of n_circuits doubles with 1.0 at ``slot`` (all zeros when slot is null)."""
    if n_circuits == 0:
        return F.array().cast("array<double>")
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_circuits - 1)),
        lambda i: F.when(i == slot, F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def align_columns(df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Match a model's feature list: drop unknown columns, add missing ones as 0, reorder."""
    present = set(df.columns)
    cols = [F.col(f"`{c}`") if c in present else F.lit(0.0).alias(c) for c in names]
    return df.select(*[F.col(k) for k in keep], *cols)


def feature_projection(features: DataFrame) -> DataFrame:
    """Keys, the nine model inputs as DOUBLE, the circuit and the label; nothing else."""
    labelled = features if "is_podium" in features.columns else with_podium_label(features)
    return labelled.select(
        "event_id",
        "driver_number",
        *[F.col(c).cast("double").alias(c) for c in MODEL_INPUTS],
        "circuit_name",
        "is_podium",
    )
