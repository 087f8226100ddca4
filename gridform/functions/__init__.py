"""Scalar column functions used by the operators."""

from gridform.functions.columns import (
    DNF_RULES,
    best_time,
    car_number,
    duration_ms,
    duration_seconds,
    is_dnf,
    is_finished,
    is_status_dnf,
    latest_time_seconds,
    no_negative_zero,
    podium_label,
    race_id,
    race_id_round,
    race_id_season,
    racecraft_score,
    threshold_class,
)

__all__ = [
    "DNF_RULES",
    "best_time",
    "car_number",
    "duration_ms",
    "duration_seconds",
    "is_dnf",
    "is_finished",
    "is_status_dnf",
    "latest_time_seconds",
    "no_negative_zero",
    "podium_label",
    "race_id",
    "race_id_round",
    "race_id_season",
    "racecraft_score",
]
