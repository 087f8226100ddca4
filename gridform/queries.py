"""Ready-made jobs over a folder of landed tables: each is a function of ``(spark, tables_dir)``.

Every function reads the Parquet tables of ``tables_dir`` with declared
schemas and returns a DataFrame; jobs that store results write them below
the session's output folder (``spark.gridform.output.dir``, else next to the
checkpoints) in a fresh folder per run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform import functions as fn
from gridform.functions import (
    duration_ms,
    is_dnf,
    is_finished,
    latest_time_seconds,
    race_id,
    race_id_round,
    race_id_season,
)
from gridform.operators import dataset as ds
from gridform.operators import drift, feeds, form, season, serving
from gridform.plans import dataset as dataset_plan
from gridform.plans import entries as entries_plan
from gridform.plans import upcoming as upcoming_plan
from gridform.session import new_run_dir, reliable_checkpoint
from gridform.sources.tables import SCHEMAS, Tables, season_scan as calendar_seasons
from gridform.streaming import Landing, refresh_entries as refresh_stream

ENTRY_KEY = ["event_id", "driver_number"]


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries assembled once and checkpointed, as every job reads them in several branches."""
    return reliable_checkpoint(entries_plan.entries_from_tables(spark, tables_dir))


# ------------------------------------------------------------------ feeds


def season_scan(spark: SparkSession, tables_dir: str, first_season: int = 2022, last_season: int = 2025) -> DataFrame:
    """Non-test events of an inclusive season range with row counts of their sessions."""
    t = Tables(spark, tables_dir)
    events = calendar_seasons(t.race_calendar, first_season, last_season).select(
        "event_id", "series_id", "season", "round_no", "event_name"
    )

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("event_id").agg(F.count(F.lit(1)).alias(name))

    out = (
        events.join(rows(t.race_results, "results_rows"), "event_id", "left")
        .join(rows(t.quali_results, "quali_rows"), "event_id", "left")
        .join(rows(t.lap_times, "lap_rows"), "event_id", "left")
    )
    return out.select(
        "event_id",
        "series_id",
        "season",
        "round_no",
        "event_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("results_rows", "quali_rows", "lap_rows")],
    )


def complete_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-test events with both race results and qualifying results."""
    t = Tables(spark, tables_dir)
    return feeds.complete_events(t.race_calendar, t.race_results, t.quali_results).select(
        "event_id", "series_id", "season", "round_no", "event_name"
    )


def normalize_qualifying(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The qualifying table with session times in milliseconds and the best time."""
    return feeds.normalize_qualifying(Tables(spark, tables_dir).quali_results)


def normalize_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The race results table with renamed columns and the status as given."""
    return feeds.normalize_results(Tables(spark, tables_dir).race_results)


def parse_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying part times read from duration text, in milliseconds."""
    q = Tables(spark, tables_dir).quali_results
    return (
        q.select("event_id", "driver_number", "q1", "q2", "q3")
        .distinct()
        .select(
            "event_id",
            F.col("driver_number").try_cast("bigint").alias("driver_number"),
            duration_ms("q1").alias("q1_ms"),
            duration_ms("q2").alias("q2_ms"),
            duration_ms("q3").alias("q3_ms"),
        )
    )


def best_qualifying_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest of the three qualifying part times of each car, in milliseconds."""
    return normalize_qualifying(spark, tables_dir).select(
        "event_id", F.col("driver_id").alias("driver_number"), "qualifying_ms"
    )


def latest_qualifying_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time of the last qualifying part each car set, in seconds."""
    return normalize_qualifying(spark, tables_dir).select(
        "event_id",
        F.col("driver_id").alias("driver_number"),
        latest_time_seconds("q1_ms", "q2_ms", "q3_ms").alias("qualifying_time"),
    )


def fastest_lap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fastest lap of each car in each event, tests included."""
    return feeds.fastest_lap(Tables(spark, tables_dir).lap_times)


def pit_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct laps with both a pit-in and a pit-out time."""
    return feeds.pit_laps(Tables(spark, tables_dir).lap_times)


def min_pit_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum pit-out minus pit-in on one lap row, in seconds, per car and event."""
    return feeds.min_pit_duration(Tables(spark, tables_dir).lap_times)


def pit_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time in the pit lane at each stop of each car in each race."""
    t = Tables(spark, tables_dir)
    return feeds.pit_stops(t.lap_times, t.race_calendar)


def join_qualifying(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race results with the same car's grid position and best qualifying time."""
    t = Tables(spark, tables_dir)
    joined = feeds.join_qualifying(feeds.normalize_results(t.race_results), feeds.normalize_qualifying(t.quali_results))
    return joined.select(
        "event_id",
        F.col("driver_id").alias("driver_number"),
        "driver",
        "constructor",
        "finish_position",
        "status",
        "grid_position",
        "qualifying_ms",
    )


def join_lap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race results with each car's fastest lap and minimum pit duration."""
    t = Tables(spark, tables_dir)
    joined = feeds.join_lap_stats(feeds.normalize_results(t.race_results), feeds.lap_stats(t.lap_times))
    return joined.select(
        "event_id",
        F.col("driver_id").alias("driver_number"),
        "finish_position",
        "fastest_lap_ms",
        "pit_stop_duration",
    )


def team_code_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable integer team codes in sorted name order."""
    return feeds.team_code_global(Tables(spark, tables_dir).race_results)


def team_code_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team codes per race in order of each team's best finish."""
    return feeds.team_code_per_race(Tables(spark, tables_dir).race_results)


def stamp_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race results stamped with season, round, circuit name and race id."""
    t = Tables(spark, tables_dir)
    res = feeds.normalize_results(t.race_results).select("event_id", F.col("driver_id").alias("driver_number"))
    return feeds.stamp_event(res, t.race_calendar).select(
        "event_id", "driver_number", "season", "round_no", "circuit_name", "race_id"
    )


def build_race_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display race id of every calendar event, tests included."""
    return Tables(spark, tables_dir).race_calendar.select("event_id", race_id().alias("race_id"))


def union_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every race result row of non-test events, repeats kept, with season and round.

    The landed results table already holds all seasons, so the append is one
    multi-season scan joined to the calendar.
    """
    t = Tables(spark, tables_dir)
    cal = t.race_calendar.where(~F.col("is_testing")).select("event_id", "season", "round_no")
    return t.race_results.join(cal, "event_id").select(
        "season", "round_no", "event_id", "driver_number", "abbreviation", "team_name", "team_id", "position", "status"
    )


def finish_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished and did-not-finish flags of each result."""
    res = feeds.normalize_results(Tables(spark, tables_dir).race_results)
    return res.select(
        "event_id",
        F.col("driver_id").alias("driver_number"),
        is_finished().alias("is_finished"),
        is_dnf().alias("is_dnf"),
    )


def race_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical pace of each car on undisturbed laps, alone and against the field."""
    t = Tables(spark, tables_dir)
    return season.race_pace(t.lap_times, t.race_calendar)


def championship_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers' championship after every race of every series."""
    t = Tables(spark, tables_dir)
    return season.championship_standings(t.race_results, t.race_calendar)


def feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which races the entries lose, and which data their cars lack."""
    t = Tables(spark, tables_dir)
    return season.feed_coverage(t.race_calendar, t.quali_results, t.race_results, t.lap_times)


# ------------------------------------------------------------------ entries


def build_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assemble one row per car per race and store it partitioned by season."""
    path = new_run_dir(spark, "entries")
    entries_plan.store_entries(entries_plan.entries_from_tables(spark, tables_dir), path)
    return entries_plan.read_entries(spark, path)


def rebuild_seasons(spark: SparkSession, tables_dir: str, first_season: int = 2022, last_season: int = 2025) -> DataFrame:
    """Rebuild a season range of a stored entries table in place, twice, and return it."""
    path = new_run_dir(spark, "entries")
    entries_plan.store_entries(entries_plan.entries_from_tables(spark, tables_dir), path)
    entries_plan.rebuild_seasons(spark, tables_dir, path, first_season, last_season)
    stored = entries_plan.rebuild_seasons(spark, tables_dir, path, first_season, last_season)
    return stored.select(
        "event_id", "driver_number", "season", "finish_position", "grid_position", "qualifying_ms", "fastest_lap_ms"
    )


def refresh_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries kept up to date by streams of results, qualifying and laps, once all their files are read."""
    path = new_run_dir(spark, "entries")
    folder = tables_dir.rstrip("/")
    landing = Landing(*[f"{folder}/{name}.parquet" for name in ("race_results", "quali_results", "lap_times")])
    refresh_stream(Tables(spark, tables_dir).race_calendar, landing, path).awaitTermination()
    return entries_plan.read_entries(spark, path)


def entries_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries written as headered CSV and read back with the declared schema."""
    path = new_run_dir(spark, "entries-csv")
    back = entries_plan.entries_csv_roundtrip(_entries(spark, tables_dir), path)
    return back.select(*entries_plan.CSV_COLUMNS)


# ------------------------------------------------------------------ features


def racecraft_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places gained in each race."""
    return _entries(spark, tables_dir).select(*ENTRY_KEY, fn.racecraft_score().alias("racecraft_score"))


def podium_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Podium label of each entry."""
    return _entries(spark, tables_dir).select(*ENTRY_KEY, fn.podium_label().alias("is_podium"))


def driver_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver form up to and including each race, with the gap to pole."""
    e = _entries(spark, tables_dir)
    d = form.with_driver_form(e)
    gap = form.with_gap_to_pole(e).select(*ENTRY_KEY, "qualifying_gap_to_pole")
    return d.join(gap, ENTRY_KEY).select(
        *ENTRY_KEY,
        "racecraft_score",
        "is_dnf",
        "avg_finish_l5",
        "recent_dnf_count_l5",
        "avg_racecraft_l22",
        "qualifying_gap_to_pole",
    )


def avg_finish_l5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean finish over the driver's last five races, this one included."""
    return form.with_driver_form(_entries(spark, tables_dir)).select(*ENTRY_KEY, "avg_finish_l5")


def dnf_count_l5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-finishes in the driver's last five races, this one included."""
    return form.with_driver_form(_entries(spark, tables_dir)).select(*ENTRY_KEY, "recent_dnf_count_l5")


def avg_racecraft_l22(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean places gained over the driver's last 22 races, this one included."""
    return form.with_driver_form(_entries(spark, tables_dir)).select(*ENTRY_KEY, "avg_racecraft_l22")


def track_specialization_l22(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish relative to the driver's all-time mean at the circuit, over 22 visits."""
    return form.with_track_specialization(_entries(spark, tables_dir)).select(*ENTRY_KEY, "track_specialization_l22")


def team_avg_lap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fastest lap of the team's cars in the race, in seconds."""
    return form.with_team_race_pace(_entries(spark, tables_dir)).select(*ENTRY_KEY, "team_avg_lap")


def car_pace_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own fastest lap minus the team's mean fastest lap in the race, in seconds."""
    return form.with_team_race_pace(_entries(spark, tables_dir)).select(*ENTRY_KEY, "car_pace_delta")


def car_pace_delta_l5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team's mean car pace delta over its last five car rows."""
    return form.with_team_form(_entries(spark, tables_dir)).select(*ENTRY_KEY, "recent_car_pace_delta_l5")


def team_pace_delta_l22(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team's mean car pace delta over its last 22 car rows."""
    return form.with_team_form(_entries(spark, tables_dir)).select(*ENTRY_KEY, "team_avg_pace_delta_l22")


def reliability_rate_l22(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team's share of finishes over its last 22 car rows."""
    return form.with_team_form(_entries(spark, tables_dir)).select(*ENTRY_KEY, "overall_reliability_rate_l22")


def gap_to_pole(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best qualifying time minus the race's fastest, in seconds."""
    return form.with_gap_to_pole(_entries(spark, tables_dir)).select(*ENTRY_KEY, "qualifying_gap_to_pole")


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry with its eight form features, stored as the processed table."""
    feats = form.build_features(_entries(spark, tables_dir)).select(*ENTRY_KEY, "season", *form.FEATURES)
    path = new_run_dir(spark, "processed")
    feats.write.mode("overwrite").partitionBy("season").parquet(path)
    return spark.read.parquet(path).select(*ENTRY_KEY, *form.FEATURES)


def leak_free_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form features from earlier races only."""
    return form.leak_free_features(_entries(spark, tables_dir))


def driver_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's rating before and after every race, by whom they beat."""
    return season.driver_ratings(entries_plan.entries_from_tables(spark, tables_dir))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model input has moved in a season from all earlier seasons."""
    entries = _entries(spark, tables_dir)
    rows = form.leak_free_features(entries).join(entries.select(*ENTRY_KEY, "season"), ENTRY_KEY)
    return drift.feature_drift(rows, ds.MODEL_INPUTS)


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving-time history features for every past entry."""
    feats = form.build_features(_entries(spark, tables_dir))
    return form.walk_forward_backtest(feats).select(
        *ENTRY_KEY,
        "avg_finish_l5",
        "recent_dnf_count_l5",
        "avg_racecraft_l22",
        "track_specialization_l22",
        "team_avg_pace_delta_l22",
        "overall_reliability_rate_l22",
        "recent_car_pace_delta_l5",
    )


# ------------------------------------------------------------------ dataset


def _split(spark: SparkSession, tables_dir: str, by_race: bool = False) -> DataFrame:
    return dataset_plan.split_entries(_entries(spark, tables_dir), by_race=by_race)


def chronological_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry numbered from 0 in time order."""
    return ds.chronological_order(_entries(spark, tables_dir)).select(*ENTRY_KEY, "row_idx")


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, validation and test by fixed row offsets in time order."""
    return _split(spark, tables_dir).select(*ENTRY_KEY, "row_idx", "split")


def race_boundary_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, validation and test cut at race boundaries."""
    return _split(spark, tables_dir, by_race=True).select(*ENTRY_KEY, "split")


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split."""
    return ds.split_sizes(_split(spark, tables_dir))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negatives to positives over train plus validation."""
    return ds.class_balance(_split(spark, tables_dir))


def union_train_val(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and validation rows of the prepared table."""
    return ds.union_train_val(_split(spark, tables_dir)).select(*ENTRY_KEY, "row_idx", "split", "is_podium")


def time_series_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five expanding time-ordered folds over train plus validation."""
    tv = ds.union_train_val(_split(spark, tables_dir)).select(*ENTRY_KEY, "row_idx")
    return ds.time_series_folds(tv, n_folds=5).select("fold", "role", *ENTRY_KEY, "p")


def one_hot_circuit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's circuit slot in the training vocabulary, and the vocabulary size."""
    split = _split(spark, tables_dir)
    vocab = ds.circuit_vocabulary(split)
    n = vocab.count()
    return ds.encode_circuit(split, vocab).select(
        *ENTRY_KEY, "circuit_name", "circuit_slot", F.lit(n).cast("int").alias("n_circuits")
    )


def feature_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine model inputs, circuit and label of every entry."""
    return ds.feature_projection(form.build_features(_entries(spark, tables_dir)))


def prepare_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled, split and encoded training table, stored partitioned by split."""
    prepared = dataset_plan.prepare_dataset(_entries(spark, tables_dir))
    path = new_run_dir(spark, "prepared")
    dataset_plan.store_prepared(prepared, path)
    return spark.read.parquet(path).select(*dataset_plan.PREPARED_COLUMNS)


def align_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows matched to the model's feature list, circuits as one indicator array."""
    prepared = dataset_plan.prepare_dataset(_entries(spark, tables_dir))
    test = prepared.table.where(F.col("split") == "test")
    aligned = ds.align_columns(test, [*ds.MODEL_INPUTS, "circuit_slot"], keep=ENTRY_KEY)
    vector = ds.circuit_vector(F.col("circuit_slot"), len(prepared.circuits))
    return aligned.select(*ENTRY_KEY, *ds.MODEL_INPUTS, vector.alias("circuit_vector"))


# ------------------------------------------------------------------ upcoming races


def _vocabulary(entries: DataFrame) -> DataFrame:
    return ds.circuit_vocabulary(dataset_plan.split_entries(entries))


def _upcoming_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-made grid by its own headers, trimmed; fails if a required column is missing."""
    raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/upcoming_grid.parquet")
    grid = feeds.conform_columns(raw, ["event_id", *serving.UPCOMING_COLUMNS])
    return grid.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["upcoming_grid"] if f.name in grid.columns])


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated upcoming grid with trimmed headers; input lacking a column is rejected."""
    return _upcoming_grid(spark, tables_dir).select("event_id", *serving.UPCOMING_COLUMNS)


def upcoming_qualifying(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying sessions as the scoring input table, stored sorted by grid slot."""
    t = Tables(spark, tables_dir)
    table = upcoming_plan.upcoming_qualifying(t.quali_results, t.race_calendar)
    path = new_run_dir(spark, "upcoming-qualifying")
    upcoming_plan.write_upcoming_qualifying(table, path)
    return spark.read.parquet(path)


def grid_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten cars of each upcoming race in grid order."""
    return serving.grid_order(Tables(spark, tables_dir).upcoming_grid)


def upcoming_gap_to_pole(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap of each upcoming grid row to its race's fastest qualifying time."""
    return serving.upcoming_gap_to_pole(Tables(spark, tables_dir).upcoming_grid).select(
        "event_id", "driver_id", "grid_position", "qualifying_time", "qualifying_gap_to_pole"
    )


def distinct_entrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per car of each upcoming race."""
    return serving.distinct_entrants(Tables(spark, tables_dir).upcoming_grid)


def parse_race_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season and round of each distinct upcoming race id; a malformed id fails the job."""
    ids = Tables(spark, tables_dir).upcoming_grid.select("race_id").distinct()
    return ids.select("race_id", race_id_season().alias("season"), race_id_round().alias("round_no"))


def _targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return serving.with_targets(serving.distinct_entrants(t.upcoming_grid), t.race_calendar)


def history_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upcoming entrant paired with its earlier races."""
    return serving.history_asof(_targets(spark, tables_dir), _entries(spark, tables_dir))


def last_n_per_driver(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The latest n earlier races of each upcoming entrant."""
    hist = serving.last_n_history(_targets(spark, tables_dir), _entries(spark, tables_dir).select(
        "event_id", "series_id", "driver_number", "season", "round_no"
    ), n=n)
    return hist.select("event_id", "driver_id", "rn", "history_event_id")


def _asof(spark: SparkSession, tables_dir: str, dnf_rule: str = "status_dnf") -> DataFrame:
    feats = form.build_features(_entries(spark, tables_dir))
    return serving.asof_history_features(_targets(spark, tables_dir), feats, dnf_rule=dnf_rule)


def asof_avg_finish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upcoming entrant's mean finish over its last five earlier races."""
    return _asof(spark, tables_dir).select("event_id", "driver_id", "avg_finish_l5")


def asof_dnf_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races with status exactly 'DNF' among each entrant's last five earlier races."""
    return _asof(spark, tables_dir).select("event_id", "driver_id", "recent_dnf_count_l5")


def asof_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored form features re-averaged over each entrant's latest earlier races."""
    return _asof(spark, tables_dir).select(
        "event_id",
        "driver_id",
        "avg_racecraft_l22",
        "track_specialization_l22",
        "team_avg_pace_delta_l22",
        "overall_reliability_rate_l22",
        "recent_car_pace_delta_l5",
    )


def one_hot_upcoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upcoming race's circuit in the training vocabulary."""
    vocab = _vocabulary(_entries(spark, tables_dir))
    return serving.place_circuits(Tables(spark, tables_dir).upcoming_grid, vocab)


def entrant_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature row per upcoming entrant, before imputation."""
    t = Tables(spark, tables_dir)
    entries = _entries(spark, tables_dir)
    return upcoming_plan.entrant_features(
        t.upcoming_grid, t.race_calendar, form.build_features(entries), _vocabulary(entries)
    )


def median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entrant features with nulls filled by the race's medians."""
    rows = entrant_features(spark, tables_dir)
    return serving.median_impute(rows, ds.MODEL_INPUTS, by="event_id").select(*upcoming_plan.ENTRANT_COLUMNS)


def prediction_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input of every upcoming entrant, stored as a table."""
    t = Tables(spark, tables_dir)
    grid = _upcoming_grid(spark, tables_dir)
    entries = _entries(spark, tables_dir)
    rows = upcoming_plan.prediction_input(
        grid, t.race_calendar, form.build_features(entries), _vocabulary(entries)
    )
    path = new_run_dir(spark, "prediction-input")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*upcoming_plan.ENTRANT_COLUMNS)


def driver_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver code of each upcoming entrant, 'Driver_<number>' when unknown."""
    t = Tables(spark, tables_dir)
    return serving.driver_names(serving.distinct_entrants(t.upcoming_grid), t.race_calendar, t.car_roster)


# ------------------------------------------------------------------ model


# Fitted podium models of this process, keyed by session and a digest of the
# training table, so that the jobs below share a fit only while the data are the same.
_FITTED: dict[tuple, dict] = {}


def _test_rows(fit: dict) -> DataFrame:
    return fit["table"].where(F.col("split") == "test")
