"""Jobs that build feature tables and cohorts.

Each feature job writes two outputs: `<name>.parquet` with code lists, which models train on and
a rerun can `resume` from, and `<name>.csv` with one binary column per indicator. In `score` mode
there is no label and the death table is not required. `allow_list` is the name of a side file
or the path to any text file; if it is empty, all codes are kept.
"""

from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.features.audits import (
    audit_window_losses,
    compute_days_to_death,
    find_unscored_people,
    sweep_lookbacks,
)
from caretrail.features.builder import build_features, build_labels
from caretrail.features.cohorts import (
    CONTROL_SAMPLE_SIZE,
    CONTROL_SEED,
    DEMOGRAPHIC_FLAGS,
    MinMaxScaling,
    build_cohort,
    build_cohort_demographics,
    downsample_controls,
    mark_cases,
    filter_visits_near_death,
)
from caretrail.features.matrix import write_matrix
from caretrail.features.scopes import (
    LookbackScope,
    TumblingWindowScope,
    get_last_visits,
    build_window_grid,
)
from caretrail.features.standard import history_table, lookback_table, window_table
from caretrail.functions.dates import HORIZON_DAYS, WINDOW_DAYS
from caretrail.functions.numbers import rounded_ratio
from caretrail.schema import DEATH, PERSON, VISIT
from caretrail.sources.outputs import OutputFolder
from caretrail.sources.side_files import ALLOW_LIST
from caretrail.sources.tables import InputFolder

LOOKBACK_LENGTHS = (30, 90, 180, 365)
MAX_DAYS_TO_DEATH = 1000


def _is_train_mode(mode: str) -> bool:
    if mode not in ("train", "score"):
        raise ValueError(f"mode must be 'train' or 'score', not {mode!r}")
    return mode == "train"


def _write_features(
    build_fn: Callable[[], DataFrame], output: OutputFolder, name: str, resume: bool
) -> DataFrame:
    features_df = output.write_or_resume(build_fn, name, resume)
    write_matrix(features_df, output, name)
    return features_df


def window_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    mode: str = "train",
    name: str | None = None,
    window_days: int = WINDOW_DAYS,
    allow_list: str | None = ALLOW_LIST,
    resume: bool = False,
) -> DataFrame:
    """Build utilization, recency and code lists per person and tumbling window (latest only in `score` mode)."""
    build_fn = partial(
        window_table,
        InputFolder(spark, input_dir),
        _is_train_mode(mode),
        window_days,
        allow_list,
    )
    return _write_features(
        build_fn,
        OutputFolder(spark, output_dir, "windows"),
        name or f"windows_{mode}",
        resume,
    )


def window_features_train(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the labelled training table: one row per person and 180-day window with a visit."""
    return window_features(spark, input_dir, output_dir, "train")


def window_features_score(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the scoring table: each person's latest 180-day window, without reading the death table."""
    return window_features(spark, input_dir, output_dir, "score")


def lookback_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    mode: str = "train",
    lookback_days: int = WINDOW_DAYS,
    horizon_days: int = HORIZON_DAYS,
    allow_list: str | None = ALLOW_LIST,
    resume: bool = False,
) -> DataFrame:
    """Build per-person features over the lookback ending at the last visit, labelled by death within the horizon."""
    tables = InputFolder(spark, input_dir)
    build_fn = partial(
        lookback_table,
        tables,
        _is_train_mode(mode),
        lookback_days,
        horizon_days,
        allow_list,
    )
    return _write_features(
        build_fn,
        OutputFolder(spark, output_dir, "lookback"),
        f"lookback_{mode}",
        resume,
    )


def lookback_features_score(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the lookback table for scoring, without reading the death table."""
    return lookback_features(spark, input_dir, output_dir, "score")


def history_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    mode: str = "train",
    allow_list: str | None = ALLOW_LIST,
    resume: bool = False,
) -> DataFrame:
    """Build per-person features over the full history, labelled by death within the horizon of any visit."""
    build_fn = partial(
        history_table, InputFolder(spark, input_dir), _is_train_mode(mode), allow_list
    )
    return _write_features(
        build_fn, OutputFolder(spark, output_dir, "history"), f"history_{mode}", resume
    )


def history_features_score(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the full-history table for scoring, without reading the death table."""
    return history_features(spark, input_dir, output_dir, "score")


def case_control_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sample_size: int = CONTROL_SAMPLE_SIZE,
    seed: int = CONTROL_SEED,
    unit: str = "row",
) -> DataFrame:
    """Build a rebalanced lookback table, with all codes, from people who died and a sample of controls.

    The sample contains exactly `sample_size` visit rows, or that many people if `unit="person"`.
    """
    tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "case_control")
    visits = output.write_table(
        downsample_controls(tables, sample_size, seed, unit), "sampled_visits"
    )
    features_df = build_features(
        ChainMap({VISIT.name: visits}, tables), LookbackScope(get_last_visits(visits))
    )
    flagged_df = mark_cases(features_df, tables[DEATH.name]).selectExpr(
        "person_id", "is_case", *features_df.columns[1:]
    )
    return _write_features(lambda: flagged_df, output, "case_control", resume=False)


def prediction_cohort(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prediction date (a visit near death, else the last visit) and label of everyone with a visit as CSV."""
    tables = InputFolder(spark, input_dir)
    cohort = build_cohort(tables[VISIT.name], tables[DEATH.name])
    return OutputFolder(spark, output_dir, "cohort").write_csv(cohort, "cohort")


def end_of_life_visits(
    spark: SparkSession, input_dir: str, days: int = HORIZON_DAYS
) -> DataFrame:
    """List the visits that qualify a person as a case: those at most 180 days before death, or after it."""
    tables = InputFolder(spark, input_dir)
    days_to_death = F.datediff("death_date", "visit_start_date").alias("days_to_death")
    visits = filter_visits_near_death(tables[VISIT.name], tables[DEATH.name], days)
    return visits.select(
        "person_id", VISIT.key, "visit_start_date", "death_date", days_to_death
    )


def demographic_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the baseline model's features as CSV: scaled age, one gender flag and five race flags.

    The fitted age range is saved to `age_range.json` so the same scaling can be applied to other data.
    """
    tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "demographics")
    cohort = build_cohort(tables[VISIT.name], tables[DEATH.name])
    people = output.write_table(
        build_cohort_demographics(cohort, tables[PERSON.name]), "demographics"
    )
    age_scaler = MinMaxScaling.fit(people, "age")
    output.write_json(asdict(age_scaler), "age_range")
    scaled_df = people.select(
        "person_id",
        "death",
        "age",
        age_scaler.scale("age").alias("scaled_age"),
        *DEMOGRAPHIC_FLAGS,
    )
    output.write_csv(scaled_df, "demographics")
    return scaled_df


def time_to_death(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cap: int = MAX_DAYS_TO_DEATH,
) -> DataFrame:
    """Report the days from each person's last visit and last event in each domain to their death.

    These values leak the label, so they are written under `reports`, separate from all model inputs.
    """
    report = compute_days_to_death(InputFolder(spark, input_dir), cap)
    return OutputFolder(spark, output_dir, "time_to_death").write_table(
        report, "reports/time_to_death"
    )


def lookback_sweep(
    spark: SparkSession, input_dir: str, lengths: Sequence[int] = LOOKBACK_LENGTHS
) -> DataFrame:
    """Compute each person's care utilization for several lookback lengths in one run, to help choose a length."""
    return sweep_lookbacks(InputFolder(spark, input_dir), lengths, HORIZON_DAYS)


def feature_loss_audit(
    spark: SparkSession, input_dir: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Audit the visit and event rows that are excluded from the windowed feature table."""
    tables = InputFolder(spark, input_dir)
    return audit_window_losses(tables, build_window_grid(tables, window_days))


def unscored_people(spark: SparkSession, input_dir: str) -> DataFrame:
    """List people with no feature row, and therefore no risk score, along with the records they do have."""
    return find_unscored_people(InputFolder(spark, input_dir))


def window_class_balance(
    spark: SparkSession, input_dir: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Report the training table's row count, deaths, cumulative row count and rows per death for each window."""
    tables = InputFolder(spark, input_dir)
    grid = build_window_grid(tables, window_days)
    by_window = build_labels(tables, TumblingWindowScope(grid)).groupBy("window_id")
    row_count = F.col("row_count")
    death_count = F.col("deaths")
    global_window = Window.partitionBy()
    return by_window.agg(
        F.count("*").alias("row_count"), F.sum("label").alias("deaths")
    ).select(
        "window_id",
        grid.start_of(F.col("window_id")).alias("window_start"),
        row_count,
        death_count,
        F.sum(row_count).over(Window.orderBy("window_id")).alias("cumulative_rows"),
        rounded_ratio(row_count, death_count).alias("imbalance"),
        rounded_ratio(
            F.sum(row_count).over(global_window), F.sum(death_count).over(global_window)
        ).alias("overall_imbalance"),
    )
