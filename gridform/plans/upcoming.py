"""Prepare and score upcoming races: qualifying input, entrant features and predictions.

Any number of upcoming races is handled at once; the race and circuit of
each entrant come from its own upcoming rows. History features come from the
stored entries through the ordinal-based as-of lookup of
``operators.serving``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.functions import latest_time_seconds, race_id
from gridform.operators import form, serving
from gridform.operators.dataset import MODEL_INPUTS
from gridform.operators.feeds import conform_columns, normalize_qualifying

ENTRANT_COLUMNS = [
    "event_id",
    "driver_id",
    *MODEL_INPUTS,
    "circuit_slot",
]


def upcoming_qualifying(quali: DataFrame, calendar: DataFrame) -> DataFrame:
    """Qualifying sessions as the five-column scoring input, keyed by event.

    grid_position is the qualifying rank, qualifying_time the last part a car
    set (in seconds), race_id and circuit_name come from the event.
    """
    q = normalize_qualifying(quali)
    events = calendar.where(~F.col("is_testing")).select(
        "event_id", race_id().alias("race_id"), F.col("event_name").alias("circuit_name")
    )
    return q.join(events, "event_id").select(
        "event_id",
        "driver_id",
        F.col("grid_position").cast("double").alias("grid_position"),
        latest_time_seconds("q1_ms", "q2_ms", "q3_ms").alias("qualifying_time"),
        "race_id",
        "circuit_name",
    )


def write_upcoming_qualifying(table: DataFrame, path: str) -> None:
    """Store the input table sorted by grid position (missing slots last), replacing the folder."""
    table.orderBy(F.asc_nulls_last("grid_position"), "event_id", "driver_id").write.mode("overwrite").parquet(path)


def entrant_features(
    grid: DataFrame,
    calendar: DataFrame,
    features: DataFrame,
    vocabulary: DataFrame,
    dnf_rule: str = "status_dnf",
) -> DataFrame:
    """One feature row per upcoming entrant, before imputation; rookies are kept.

    ``features`` are stored entries with their form features; ``vocabulary``
    maps training circuits to slots.
    """
    chosen = _entrants(grid)
    targets = serving.with_targets(chosen, calendar)
    history = serving.asof_history_features(targets, features, dnf_rule=dnf_rule)
    return _placed(chosen, history, vocabulary)


def _entrants(grid: DataFrame) -> DataFrame:
    """One row per car of each upcoming race with its gap to the fastest time of any row."""
    grid = conform_columns(grid, serving.UPCOMING_COLUMNS)
    pole = grid.groupBy("event_id").agg(F.min("qualifying_time").alias("_pole"))
    gap = F.col("qualifying_time") - F.col("_pole") + F.lit(0.0)
    return serving.distinct_entrants(grid).join(pole, "event_id", "left").withColumn("qualifying_gap_to_pole", gap).drop("_pole")


def _placed(chosen: DataFrame, history: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Entrants with their history features and their circuit's place in the vocabulary."""
    circuits = serving.place_circuits(chosen, vocabulary).select("event_id", "circuit_name", "circuit_slot")
    return (
        chosen.join(history, serving.ENTRANT_KEY, "left")
        .join(circuits, ["event_id", "circuit_name"], "left")
        .select(*ENTRANT_COLUMNS)
    )


def leak_free_entrants(
    grid: DataFrame, calendar: DataFrame, quali: DataFrame, entries: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """One row per upcoming entrant with the very features that a podium model is trained on, before imputation.

    A car's team is that of its qualifying row for the race. Without one it is
    the team of its latest race.
    """
    chosen = _entrants(grid)
    teams = normalize_qualifying(quali).select(
        "event_id", "driver_id", F.coalesce("constructor_id", "constructor").alias("team_key")
    )
    entrants = serving.with_targets(chosen, calendar).join(teams, serving.ENTRANT_KEY, "left").select(
        "event_id",
        "series_id",
        F.col("t_season").alias("season"),
        F.col("t_round").alias("round_no"),
        "circuit_name",
        F.col("driver_id").alias("driver_number"),
        "team_key",
    )
    history = form.leak_free_entrants(entrants, entries).withColumnRenamed("driver_number", "driver_id")
    return _placed(chosen, history, vocabulary)


def prediction_input(
    grid: DataFrame,
    calendar: DataFrame,
    features: DataFrame,
    vocabulary: DataFrame,
    dnf_rule: str = "status_dnf",
) -> DataFrame:
    """Model input per upcoming entrant: history features imputed with the race's medians."""
    rows = entrant_features(grid, calendar, features, vocabulary, dnf_rule)
    return serving.median_impute(rows, MODEL_INPUTS, by="event_id").select(*ENTRANT_COLUMNS)
