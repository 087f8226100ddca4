"""Serving operators: the upcoming grid, point-in-time history, imputation and selection.

History lookups are written without a join that pairs each entrant with its
whole past. Entrants are placed into their driver's sequence of entries as
marker rows, and the distributed running count of ``operators.ordering``
gives each marker the number ``t`` of the driver's entries strictly before
the target race. The last n history rows are then the entries with ordinals
t-n .. t-1: an equi-join on (driver, ordinal) with at most n partners per
entrant, however long a driver's history is. ``history_asof``, whose output
is every pair, uses the same ordinals with the range 0 .. t-1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.functions import DNF_RULES, no_negative_zero, race_id_round, race_id_season
from gridform.operators.form import DRIVER_KEY
from gridform.operators.ordering import running_totals

UPCOMING_COLUMNS = ["driver_id", "grid_position", "qualifying_time", "race_id", "circuit_name"]
ENTRANT_KEY = ["event_id", "driver_id"]


def upcoming_gap_to_pole(grid: DataFrame) -> DataFrame:
    """Distinct grid rows with the gap to the race's fastest time, taken over all rows.

    The pole time is a partial aggregation per race joined back, so repeated
    and re-entered rows count, and a large race never sits in one task.
    """
    pole = grid.groupBy("event_id").agg(F.min("qualifying_time").alias("_pole"))
    return (
        grid.distinct()
        .join(pole, "event_id", "left")
        .withColumn("qualifying_gap_to_pole", no_negative_zero(F.col("qualifying_time") - F.col("_pole")))
        .drop("_pole")
    )


def distinct_entrants(grid: DataFrame) -> DataFrame:
    """One row per car of each upcoming race: the row with the best grid slot, then time.

    Written as a ``min`` over a struct (grid slot nulls last, then time nulls
    last), which is a partial aggregation: a car entered many times collapses
    map-side instead of filling one window partition.
    """
    best = F.min(
        F.struct(
            F.col("grid_position").isNull().alias("g_null"),
            F.col("grid_position").alias("g"),
            F.col("qualifying_time").isNull().alias("q_null"),
            F.col("qualifying_time").alias("q"),
            F.col("race_id").alias("race_id"),
            F.col("circuit_name").alias("circuit_name"),
        )
    )
    return grid.groupBy(*ENTRANT_KEY).agg(best.alias("_b")).select(
        *ENTRANT_KEY,
        F.col("_b.g").alias("grid_position"),
        F.col("_b.q").alias("qualifying_time"),
        F.col("_b.race_id").alias("race_id"),
        F.col("_b.circuit_name").alias("circuit_name"),
    )


def grid_order(grid: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows of each upcoming race by grid slot (nulls last), car, then time."""
    w = Window.partitionBy("event_id").orderBy(
        F.asc_nulls_last("grid_position"), F.asc("driver_id"), F.asc_nulls_last("qualifying_time")
    )
    return (
        grid.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("event_id", "rank", "driver_id", "grid_position", "qualifying_time")
    )


def with_targets(entrants: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the target race's series (from the calendar) and season and round (from race_id)."""
    series = calendar.select("event_id", "series_id")
    return entrants.join(series, "event_id", "left").select(
        "*",
        race_id_season("race_id").alias("t_season"),
        race_id_round("race_id").alias("t_round"),
    )


def history_positions(targets: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Driver ordinals of the entries and, per entrant, the count of earlier entries.

    Returns ``(history, markers)``: history rows are the entries of drivers with
    an entrant, with ``history_event_id`` for ``event_id`` and ``_h_ord``, their
    0-based position in the driver's races. Markers carry ``_t``, the number of
    the driver's entries with (season, round) before the target.
    """
    known = targets.where(F.col("series_id").isNotNull())
    marks = known.select(
        "series_id",
        F.col("driver_id").alias("driver_number"),
        F.col("t_season").alias("season"),
        F.col("t_round").alias("round_no"),
        F.lit(0).alias("_real"),
        "event_id",
    )
    real = entries.join(marks.select(*DRIVER_KEY).distinct(), DRIVER_KEY, "left_semi").withColumn("_real", F.lit(1))
    order = ["season", "round_no", "_real", "event_id"]
    both = real.unionByName(marks, allowMissingColumns=True)
    counted = running_totals(both, order, {"_before": F.col("_real")}, keys=DRIVER_KEY)
    position = F.col("_before").cast("bigint")
    history = counted.where(F.col("_real") == 1).select(
        F.col("event_id").alias("history_event_id"), *[c for c in entries.columns if c != "event_id"], position.alias("_h_ord")
    )
    markers = counted.where(F.col("_real") == 0).select(
        "event_id", "series_id", F.col("driver_number").alias("driver_id"), position.alias("_t")
    )
    return history, markers


def _earlier_races(targets: DataFrame, entries: DataFrame, most: int | None = None) -> DataFrame:
    """Each entrant with its latest ``most`` earlier races (all by default), found by position, newest first in ``rn``."""
    history, markers = history_positions(targets, entries)
    oldest = F.lit(0) if most is None else F.greatest(F.col("_t") - most, F.lit(0))
    wanted = markers.where(F.col("_t") > 0).withColumn("_h_ord", F.explode(F.sequence(oldest.cast("bigint"), F.col("_t") - 1)))
    return (
        wanted.join(history.withColumnRenamed("driver_number", "driver_id"), ["series_id", "driver_id", "_h_ord"])
        .withColumn("rn", (F.col("_t") - F.col("_h_ord")).cast("int"))
        .drop("_t", "_h_ord")
    )


def history_asof(targets: DataFrame, entries: DataFrame) -> DataFrame:
    """Every (entrant, earlier race of the same driver) pair; no history gives one null row."""
    races = entries.select("event_id", *DRIVER_KEY, "season", "round_no")
    found = _earlier_races(targets, races).select(*ENTRANT_KEY, "history_event_id")
    return targets.select(*ENTRANT_KEY).join(found, ENTRANT_KEY, "left")


def last_n_history(targets: DataFrame, entries: DataFrame, n: int = 5) -> DataFrame:
    """The latest n earlier races of each entrant, rn = 1 for the newest; no history, no rows.

    ``entries`` may carry extra columns (stored features); they come along.
    """
    return _earlier_races(targets, entries, n)


ASOF_MEANS = [
    ("avg_racecraft_l22", 22),
    ("track_specialization_l22", 22),
    ("team_avg_pace_delta_l22", 22),
    ("overall_reliability_rate_l22", 22),
    ("recent_car_pace_delta_l5", 5),
]


def asof_history_features(
    targets: DataFrame,
    features: DataFrame,
    dnf_rule: str = "status_dnf",
    n_short: int = 5,
    n_long: int = 22,
) -> DataFrame:
    """Per entrant, history form over its latest earlier races, in one aggregation.

    Mean finish and the non-finish count over the latest ``n_short`` rows
    (``dnf_rule`` 'status_dnf' counts status exactly 'DNF'; 'not_finished' is
    the training rule), and means of stored features over the latest
    ``n_long`` (or ``n_short``) rows. Entrants without history keep their row
    with null means and a count of 0.
    """
    rule = DNF_RULES[dnf_rule]
    cols = ["finish_position", "status", *[c for c, _ in ASOF_MEANS]]
    hist = last_n_history(
        targets,
        features.select("event_id", "series_id", "driver_number", "season", "round_no", *cols),
        n=max(n_short, n_long),
    )
    short = F.col("rn") <= n_short

    def within(c: str, n: int):
        return F.when(F.col("rn") <= n, F.col(c))

    agg = hist.groupBy(*ENTRANT_KEY).agg(
        F.avg(F.when(short, F.col("finish_position"))).alias("avg_finish_l5"),
        F.count_if(short & (rule("status") == 1)).cast("int").alias("recent_dnf_count_l5"),
        *[no_negative_zero(F.avg(within(c, n))).alias(c) for c, n in ASOF_MEANS],
    )
    out = targets.select(*ENTRANT_KEY).join(agg, ENTRANT_KEY, "left")
    return out.withColumn("recent_dnf_count_l5", F.coalesce("recent_dnf_count_l5", F.lit(0)))


def place_circuits(upcoming: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each upcoming race's circuit placed in the training vocabulary; unseen ones flagged."""
    return (
        upcoming.select("event_id", "circuit_name")
        .distinct()
        .join(vocabulary, "circuit_name", "left")
        .select(
            "event_id",
            "circuit_name",
            "circuit_slot",
            F.col("circuit_slot").isNotNull().alias("circuit_known"),
        )
    )


def median_impute(df: DataFrame, columns: Sequence[str], by: str = "event_id") -> DataFrame:
    """Fill nulls in each column with that column's exact median within the same ``by`` group.

    The median of an even count is the mean of the two middle values; a
    column without values in a group stays null. Medians are one grouped
    aggregation joined back on the group key.
    """
    meds = df.groupBy(by).agg(*[F.median(c).alias(f"_med_{c}") for c in columns])
    joined = df.join(meds, by, "left")
    return joined.select(
        *[
            F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}")).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def select_winners(
    scored: DataFrame, p: str = "podium_probability", threshold: float = 0.5, k: int = 3, car: str = "driver_id"
) -> DataFrame:
    """Per race, every car at or above the threshold, or the top k when none reaches it.

    One pass: a rank and the race's best probability come from windows over
    the race, with no separate count action. Cars are ranked by probability,
    then car number.
    """
    w = Window.partitionBy("event_id").orderBy(F.col(p).desc(), F.col(car).asc())
    race = Window.partitionBy("event_id")
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "_best", F.max(p).over(race)
    )
    keep = (F.col(p) >= threshold) | ((F.col("_best") < threshold) & (F.col("rank") <= k))
    return ranked.withColumn("selected", F.coalesce(keep, F.lit(False))).drop("_best")


def every_grid_slot(entrants: DataFrame) -> DataFrame:
    """Each entrant once for every slot from 1 to the number of entrants of its race, with ``grid_position`` set to it."""
    sizes = entrants.groupBy("event_id").agg(F.count("*").cast("int").alias("_n"))
    slots = F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("grid_slot")
    moved = entrants.join(sizes, "event_id").select(*entrants.columns, slots)
    return moved.withColumn("grid_position", F.col("grid_slot").cast("double"))


def driver_names(entrants: DataFrame, calendar: DataFrame, roster: DataFrame) -> DataFrame:
    """Driver code per entrant from the roster of the event's series and season.

    Several differing codes give the smallest; an unknown number gives
    'Driver_<number>'. The roster is reduced to one code per
    (series, season, car) by a partial aggregation before the join.
    """
    codes = roster.groupBy("series_id", "season", "car_number").agg(F.min("abbreviation").alias("code"))
    t = with_targets(entrants.select(*ENTRANT_KEY, "race_id"), calendar)
    named = t.join(
        codes,
        (t["series_id"] == codes["series_id"])
        & (t["t_season"] == codes["season"])
        & (t["driver_id"] == codes["car_number"]),
        "left",
    )
    return named.select(
        t["event_id"],
        t["driver_id"],
        F.coalesce(codes["code"], F.concat(F.lit("Driver_"), t["driver_id"].cast("string"))).alias("code"),
    )


def prediction_report(selected: DataFrame, names: DataFrame, p: str = "podium_probability") -> DataFrame:
    """Numbered report lines of the selected cars of each race.

    '<rank>. <code> (Driver ID: <id>) — Podium Probability: <p>' with p
    rounded half up to three decimals.
    """
    rows = selected.where(F.col("selected")).join(names, ENTRANT_KEY, "left")
    score = F.round(F.col(p), 3).cast("decimal(20,3)").cast("string")
    line = F.format_string(
        "%d. %s (Driver ID: %d) — Podium Probability: %s", F.col("rank"), F.col("code"), F.col("driver_id"), score
    )
    return rows.select("event_id", "rank", line.alias("line"))
