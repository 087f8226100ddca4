"""Rolling driver, team and race-context form features over the entries table.

Conventions, shared by every feature:

* A driver is ``(series_id, driver_number)``; its rows are ordered by
  ``(season, round_no, event_id)``, numerically, so round 10 follows round 2.
* A team is ``(series_id, team_key)``; its rows are cars, ordered by
  ``(season, round_no, event_id, driver_number)``.
* Frames count rows and include the current row; a null takes a slot but is
  left out of a mean, and an all-null frame gives null.
* Means of integers are computed as one division of an integer sum by a count,
  and differences of means are brought over a common denominator, so each
  value is rounded once and does not depend on summation order.

Race-level quantities (pole time, a team's mean lap in a race) are a partial
aggregation joined back on the race key, not a window, so a large race never
sits in one task. Rolling frames go through ``operators.ordering.rolling``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.functions import DNF_RULES, duration_seconds, is_dnf, is_finished, no_negative_zero, racecraft_score
from gridform.operators.ordering import ORD, Frame, rolling, running_totals

DRIVER_KEY = ["series_id", "driver_number"]
RACE_ORDER = ["season", "round_no", "event_id"]
TEAM_KEY = ["series_id", "team_key"]
TEAM_ORDER = ["season", "round_no", "event_id", "driver_number"]
CIRCUIT_KEY = ["series_id", "driver_number", "circuit_name"]
ENTRY_KEY = ["event_id", "driver_number"]

FEATURES = [
    "avg_finish_l5",
    "recent_dnf_count_l5",
    "avg_racecraft_l22",
    "track_specialization_l22",
    "recent_car_pace_delta_l5",
    "team_avg_pace_delta_l22",
    "overall_reliability_rate_l22",
    "qualifying_gap_to_pole",
]

ROLLING_CONF = "spark.gridform.rolling.strategy"


def _strategy(df: DataFrame) -> str:
    """The configured ordering strategy: ``auto`` (default), ``blocked`` or ``window``."""
    return df.sparkSession.conf.get(ROLLING_CONF, "auto")


def _roll(df: DataFrame, keys, order, frames, keep_ordinal: bool = False) -> DataFrame:
    """Rolling frames with the configured strategy."""
    return rolling(df, keys, order, frames, keep_ordinal=keep_ordinal, strategy=_strategy(df))


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as DOUBLE, null when ``den`` is 0 or null."""
    return F.when(den != 0, no_negative_zero(num.cast("double") / den.cast("double")))


# ---------------------------------------------------------------- race context


def with_gap_to_pole(entries: DataFrame) -> DataFrame:
    """qualifying_gap_to_pole: own best qualifying time minus the race's fastest, in seconds."""
    pole = entries.groupBy("event_id").agg(F.min("qualifying_ms").alias("_pole_ms"))
    return (
        entries.join(pole, "event_id", "left")
        .withColumn(
            "qualifying_gap_to_pole",
            no_negative_zero(duration_seconds(F.col("qualifying_ms") - F.col("_pole_ms"))),
        )
        .drop("_pole_ms")
    )


# ---------------------------------------------------------------- driver form


def with_driver_form(entries: DataFrame) -> DataFrame:
    """racecraft_score, is_dnf and the driver's rolling 5/5/22-race form, current race included."""
    e = entries.withColumn("racecraft_score", racecraft_score()).withColumn("is_dnf", is_dnf())
    frames = [
        Frame("_fin_sum5", "sum", "finish_position", -4),
        Frame("_fin_n5", "count", "finish_position", -4),
        Frame("recent_dnf_count_l5", "sum", "is_dnf", -4),
        Frame("_rc_sum22", "sum", "racecraft_score", -21),
        Frame("_rc_n22", "count", "racecraft_score", -21),
    ]
    out = _roll(e, DRIVER_KEY, RACE_ORDER, frames)
    return out.select(
        *[c for c in out.columns if not c.startswith("_") and c != "recent_dnf_count_l5"],
        _ratio(F.col("_fin_sum5"), F.col("_fin_n5")).alias("avg_finish_l5"),
        F.col("recent_dnf_count_l5").cast("int").alias("recent_dnf_count_l5"),
        _ratio(F.col("_rc_sum22"), F.col("_rc_n22")).alias("avg_racecraft_l22"),
    )


def with_track_specialization(entries: DataFrame) -> DataFrame:
    """track_specialization_l22 per driver and circuit.

    d = finish minus the mean finish of all the driver's rows at that circuit
    (earlier and later alike); the feature is the mean of non-null d over the
    row and up to 21 earlier visits. With frame sums s, k and group sums S, n
    that is (n*s - k*S) / (n*k), a single division.
    """
    totals = entries.groupBy(*CIRCUIT_KEY).agg(
        F.sum("finish_position").alias("_S"), F.count("finish_position").alias("_n")
    )
    e = entries.join(totals, CIRCUIT_KEY, "left")
    frames = [
        Frame("_s22", "sum", "finish_position", -21),
        Frame("_k22", "count", "finish_position", -21),
    ]
    out = _roll(e, CIRCUIT_KEY, RACE_ORDER, frames)
    num = F.col("_n") * F.col("_s22") - F.col("_k22") * F.col("_S")
    den = F.col("_n") * F.col("_k22")
    return out.withColumn("track_specialization_l22", _ratio(num, den)).drop("_S", "_n", "_s22", "_k22")


# ---------------------------------------------------------------- team form


def with_team_race_pace(entries: DataFrame) -> DataFrame:
    """team_avg_lap (seconds) and car_pace_delta (seconds) within each race and team.

    With the team's sum and count of fastest laps in the race, the delta is
    (lap*count - sum) / (count*1000): teammates' deltas sum to 0.
    """
    team_race = entries.groupBy("event_id", "team_key").agg(
        F.sum("fastest_lap_ms").alias("_lap_sum"), F.count("fastest_lap_ms").alias("_lap_n")
    )
    e = entries.join(team_race, ["event_id", "team_key"], "left")
    return (
        e.withColumn("team_avg_lap", _ratio(F.col("_lap_sum"), F.col("_lap_n") * 1000))
        .withColumn(
            "car_pace_delta",
            F.when(
                F.col("fastest_lap_ms").isNotNull(),
                _ratio(F.col("fastest_lap_ms") * F.col("_lap_n") - F.col("_lap_sum"), F.col("_lap_n") * 1000),
            ),
        )
        .drop("_lap_sum", "_lap_n")
    )


TEAM_FRAMES = [
    Frame("recent_car_pace_delta_l5", "avg", "car_pace_delta", -4),
    Frame("team_avg_pace_delta_l22", "avg", "car_pace_delta", -21),
    Frame("_fin22", "sum", "is_finished", -21),
    Frame("_rows22", "count", None, -21),
]


def with_team_form(entries: DataFrame, keep_ordinal: bool = False) -> DataFrame:
    """Team pace and reliability over the team's last 5 and 22 car rows, current row included."""
    e = with_team_race_pace(entries).withColumn("is_finished", is_finished())
    out = _roll(e, TEAM_KEY, TEAM_ORDER, TEAM_FRAMES, keep_ordinal=keep_ordinal)
    return (
        out.withColumn("recent_car_pace_delta_l5", no_negative_zero(F.col("recent_car_pace_delta_l5")))
        .withColumn("team_avg_pace_delta_l22", no_negative_zero(F.col("team_avg_pace_delta_l22")))
        .withColumn("overall_reliability_rate_l22", _ratio(F.col("_fin22"), F.col("_rows22")))
        .drop("_fin22", "_rows22")
    )


# ---------------------------------------------------------------- all features


FEATURE_COLUMNS = [
    "qualifying_gap_to_pole",
    "racecraft_score",
    "is_dnf",
    "avg_finish_l5",
    "recent_dnf_count_l5",
    "avg_racecraft_l22",
    "track_specialization_l22",
    "team_avg_lap",
    "car_pace_delta",
    "recent_car_pace_delta_l5",
    "team_avg_pace_delta_l22",
    "overall_reliability_rate_l22",
]


def build_features(entries: DataFrame) -> DataFrame:
    """Every entry with its eight form features (windows include the current race).

    The families are chained on one DataFrame instead of being computed apart
    and joined back, so the plan shuffles once per window partitioning (race,
    driver, driver and circuit, team) and never on the entry key.
    """
    chained = with_gap_to_pole(entries)
    chained = with_driver_form(chained)
    chained = with_track_specialization(chained)
    chained = with_team_form(chained)
    rest = [c for c in entries.columns if c not in ENTRY_KEY]
    return chained.select(*ENTRY_KEY, *rest, *FEATURE_COLUMNS)


# ---------------------------------------------------------------- leak-free features


TEAM_FORM = ["recent_car_pace_delta_l5", "team_avg_pace_delta_l22", "overall_reliability_rate_l22"]


def _track_form() -> Column:
    """Mean finish at the circuit minus the mean finish anywhere, from sums and counts of earlier races."""
    visits, races = F.col("_c_n"), F.col("_all_n")
    apart = F.col("_c_sum") * races - F.col("_all_sum") * visits
    return F.when((visits > 0) & (races > 0), _ratio(apart, visits * races))


def leak_free_features(entries: DataFrame) -> DataFrame:
    """Form features that use only races before the current one.

    * Driver means and the non-finish count use the 5, 5 and 22 rows before
      the current row (a count of 0 and null means without history).
    * Team features take the (leak-including) value at the team's last row of
      its most recent earlier race: the row just before the race's first row
      in the team's order, found by an equi-join on the team ordinal. A plain
      one-row shift would expose a teammate's result in the same race.
    * track_specialization_l22 is the mean finish over the previous up to 22
      visits to the circuit minus the mean over all previous races.
    * qualifying_gap_to_pole and grid_position are known before the race.
    """
    # The driver, all-races and circuit frames are chained on one DataFrame,
    # so the plan shuffles once per window partitioning and never on the entry key.
    e = (
        with_gap_to_pole(entries)
        .withColumn("racecraft_score", racecraft_score())
        .withColumn("is_dnf", is_dnf())
    )
    driver_frames = [
        Frame("_fin_sum5", "sum", "finish_position", -5, -1),
        Frame("_fin_n5", "count", "finish_position", -5, -1),
        Frame("_dnf5", "sum", "is_dnf", -5, -1),
        Frame("_rc_sum22", "sum", "racecraft_score", -22, -1),
        Frame("_rc_n22", "count", "racecraft_score", -22, -1),
    ]
    e = _roll(e, DRIVER_KEY, RACE_ORDER, driver_frames)

    # Mean finish over all previous races of the driver: running totals.
    e = running_totals(
        e,
        RACE_ORDER,
        {
            "_all_sum": F.coalesce(F.col("finish_position"), F.lit(0)),
            "_all_n": F.col("finish_position").isNotNull().cast("int"),
        },
        keys=DRIVER_KEY,
        strategy=_strategy(e),
    )
    e = _roll(
        e,
        CIRCUIT_KEY,
        RACE_ORDER,
        [Frame("_c_sum", "sum", "finish_position", -22, -1), Frame("_c_n", "count", "finish_position", -22, -1)],
    )

    team = with_team_form(entries, keep_ordinal=True).select(*ENTRY_KEY, *TEAM_KEY, ORD, *TEAM_FORM)
    first_in_race = team.groupBy("event_id", *TEAM_KEY).agg(F.min(ORD).alias("_first"))
    lookup = team.select(*TEAM_KEY, F.col(ORD).alias("_prev_ord"), *[F.col(v).alias(f"_p_{v}") for v in TEAM_FORM])
    prev = first_in_race.withColumn("_prev_ord", F.col("_first") - 1).join(lookup, [*TEAM_KEY, "_prev_ord"], "left")
    e = e.join(prev.drop("_first", "_prev_ord"), ["event_id", *TEAM_KEY], "left")

    return e.select(
        *ENTRY_KEY,
        _ratio(F.col("_fin_sum5"), F.col("_fin_n5")).alias("avg_finish_l5"),
        F.coalesce(F.col("_dnf5"), F.lit(0)).cast("int").alias("recent_dnf_count_l5"),
        _ratio(F.col("_rc_sum22"), F.col("_rc_n22")).alias("avg_racecraft_l22"),
        _track_form().alias("track_specialization_l22"),
        *[F.col(f"_p_{v}").alias(v) for v in TEAM_FORM],
        "qualifying_gap_to_pole",
        "grid_position",
    )


def _state_before(entrants: DataFrame, history: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``entrants`` with ``values`` of the last ``history`` row of the same keys in an earlier race; null without one.

    Entrants stand in the window of their key as rows without a state, before
    all rows of their own race, so they don't count for each other.
    """
    past = history.dropna(subset=list(keys)).select(
        *keys, *RACE_ORDER, F.col("driver_number").alias("_car"), F.struct(*values).alias("_state")
    )
    waiting = entrants.select(*keys, *RACE_ORDER, F.struct("*").alias("_entrant"))
    order = [*RACE_ORDER, F.col("_entrant").isNull(), "_car"]
    earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        past.unionByName(waiting, allowMissingColumns=True)
        .withColumn("_last", F.last("_state", ignorenulls=True).over(earlier))
        .where(F.col("_entrant").isNotNull())
        .select("_entrant.*", *[F.col("_last")[v].alias(v) for v in values])
    )


def leak_free_entrants(entrants: DataFrame, entries: DataFrame) -> DataFrame:
    """``leak_free_features`` of cars whose race has no result yet, without gap to pole and grid slot.

    ``entrants`` has event_id, series_id, season, round_no, circuit_name,
    driver_number and team_key; a null team is taken from the car's latest race.
    What a race leaves behind, its own row included, is what the next race may
    know. So each entrant takes the form that its driver, the driver at this
    circuit, and its team had after their latest earlier race. Only drivers and
    teams with an entrant are computed.
    """
    raced = entries.join(entrants.select(*DRIVER_KEY).distinct(), DRIVER_KEY, "left_semi")
    finished = {"_all_sum": F.coalesce("finish_position", F.lit(0)), "_all_n": F.col("finish_position").isNotNull().cast("int")}
    own = running_totals(with_driver_form(raced), RACE_ORDER, finished, keys=DRIVER_KEY, inclusive=True, strategy=_strategy(entries))
    visits = [Frame("_c_sum", "sum", "finish_position", -21), Frame("_c_n", "count", "finish_position", -21)]
    own = _roll(own, CIRCUIT_KEY, RACE_ORDER, visits).withColumnRenamed("team_key", "_last_team")
    form = ["avg_finish_l5", "recent_dnf_count_l5", "avg_racecraft_l22"]
    known = _state_before(entrants, own, DRIVER_KEY, [*form, "_all_sum", "_all_n", "_last_team"])
    known = _state_before(known, own, CIRCUIT_KEY, ["_c_sum", "_c_n"])
    known = known.withColumn("team_key", F.coalesce("team_key", "_last_team"))
    teams = with_team_form(entries.join(known.select(*TEAM_KEY).distinct(), TEAM_KEY, "left_semi"))
    known = _state_before(known, teams, TEAM_KEY, TEAM_FORM)
    return known.select(
        *ENTRY_KEY,
        "avg_finish_l5",
        F.coalesce("recent_dnf_count_l5", F.lit(0)).alias("recent_dnf_count_l5"),
        "avg_racecraft_l22",
        _track_form().alias("track_specialization_l22"),
        *TEAM_FORM,
    )


# ---------------------------------------------------------------- serving-time history


HISTORY_MEANS = [
    ("avg_racecraft_l22", 22),
    ("track_specialization_l22", 22),
    ("team_avg_pace_delta_l22", 22),
    ("overall_reliability_rate_l22", 22),
    ("recent_car_pace_delta_l5", 5),
]


def walk_forward_backtest(features: DataFrame, dnf_rule: str = "status_dnf") -> DataFrame:
    """Serving-time history features for every entry, as if its race were upcoming.

    Over the driver's earlier rows only: mean finish and non-finish count
    (``dnf_rule``, by default status exactly 'DNF') of the latest five, and
    the means of stored features over the latest 22 (or 5) rows. This is the
    window form of the as-of join, so it scales with the number of entries.
    """
    rule = DNF_RULES[dnf_rule]
    f = features.withColumn("_dnf_flag", rule("status"))
    frames = [
        Frame("_fin_sum5", "sum", "finish_position", -5, -1),
        Frame("_fin_n5", "count", "finish_position", -5, -1),
        Frame("_dnf5", "sum", "_dnf_flag", -5, -1),
    ]
    for name, n in HISTORY_MEANS:
        frames.append(Frame(name + "_h", "avg", name, -n, -1))
    out = _roll(f, DRIVER_KEY, RACE_ORDER, frames)
    return out.select(
        *ENTRY_KEY,
        _ratio(F.col("_fin_sum5"), F.col("_fin_n5")).alias("avg_finish_l5"),
        F.coalesce(F.col("_dnf5"), F.lit(0)).cast("int").alias("recent_dnf_count_l5"),
        *[no_negative_zero(F.col(name + "_h")).alias(name) for name, _ in HISTORY_MEANS],
    )
