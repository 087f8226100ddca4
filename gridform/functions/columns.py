"""Scalar column expressions: durations, race ids, finish flags and labels.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Duration text as the timing feed writes it: 'D days HH:MM:SS' with an optional
# fraction of up to six digits, for example '0 days 00:01:25.432000'.
DURATION_TEXT = r"^(\d+) days (\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_ms(text) -> Column:
    """Milliseconds of a duration text such as '0 days 00:01:25.432000'.

    The fraction is truncated to whole milliseconds. Null, 'NaT', empty text,
    surrounding spaces and any other form (for example '1:25.432') give null.
    """
    s = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(s, DURATION_TEXT, i).try_cast("bigint")

    frac = F.regexp_extract(s, DURATION_TEXT, 6)
    frac_ms = F.when(frac == "", F.lit(0)).otherwise(
        F.substring(F.rpad(frac, 3, "0"), 1, 3).cast("bigint")
    )
    within_day = part(2) * 3_600_000 + part(3) * 60_000 + part(4) * 1_000 + frac_ms
    total = F.try_add(F.try_multiply(part(1), F.lit(86_400_000)), within_day)  # more days than fit give null
    return F.when(s.rlike(DURATION_TEXT), total).cast("bigint")


def best_time(*times) -> Column:
    """Row-wise minimum that skips missing values; null when all are missing."""
    return F.least(*[_col(t) for t in times])


def duration_seconds(ms) -> Column:
    """A duration in milliseconds, or a difference of two, as float seconds."""
    return _col(ms) / F.lit(1000.0)


def latest_time_seconds(q1, q2, q3) -> Column:
    """Time of the last qualifying part set (q3, else q2, else q1), in seconds."""
    return duration_seconds(F.coalesce(_col(q3), _col(q2), _col(q1)))


def race_id(season="season", round_no="round_no") -> Column:
    """Display race id: season, underscore, unpadded round ('2025_7')."""
    return F.concat_ws("_", _col(season).cast("string"), _col(round_no).cast("string"))


def race_id_season(race_id_col="race_id") -> Column:
    """Season of a race id: the text before the first underscore, as INT.

    Text that is not a whole number raises under ANSI mode instead of giving null.
    """
    return F.substring_index(_col(race_id_col), "_", 1).cast("int")


def race_id_round(race_id_col="race_id") -> Column:
    """Round of a race id: its second underscore-separated token, as INT.

    A token that is not a whole number (for example '2025_Australia'), or a
    missing token, raises an error rather than giving null.
    """
    return F.split(_col(race_id_col), "_").getItem(1).cast("int")


def car_number(text) -> Column:
    """Car number given as text ('7', '144') as BIGINT."""
    return _col(text).try_cast("bigint")


def is_finished(status="status") -> Column:
    """1 when the status is exactly 'Finished' (case and spaces count), else 0."""
    return _col(status).eqNullSafe("Finished").cast("int")


def is_dnf(status="status") -> Column:
    """Training rule for a non-finish: anything but exactly 'Finished', null included."""
    return 1 - is_finished(status)


def is_status_dnf(status="status") -> Column:
    """Serving rule for a non-finish: the status is exactly 'DNF'."""
    return _col(status).eqNullSafe("DNF").cast("int")


DNF_RULES = {"not_finished": is_dnf, "status_dnf": is_status_dnf}


def podium_label(finish="finish_position", k: int = 3) -> Column:
    """1 for a finish in places 1..k, else 0 (a null finish gives 0)."""
    return F.coalesce(_col(finish).between(1, k), F.lit(False)).cast("int")


def racecraft_score(grid="grid_position", finish="finish_position") -> Column:
    """Places gained: grid position minus finishing position; null if either is null."""
    return (_col(grid) - _col(finish)).cast("int")


def threshold_class(p, threshold: float = 0.5) -> Column:
    """Predicted class 1 when the probability is at least the threshold."""
    return (_col(p) >= F.lit(threshold)).cast("int")


def no_negative_zero(c) -> Column:
    """Turn -0.0 into 0.0 so that equal values also hash equal."""
    return _col(c) + F.lit(0.0)
