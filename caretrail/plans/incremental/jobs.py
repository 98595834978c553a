"""Jobs that incrementally update a stored table from a streaming feed or delivered files.

When rerun with the same `output_dir`, a job processes only new data. After an interruption it resumes
without losing or duplicating rows. To process a feed continuously, call `start` on the same table in
`caretrail.streaming.tables`.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caretrail.concurrency import map_concurrently, run_concurrently
from caretrail.features.allow_list import AllowList
from caretrail.features.builder import LABEL, VISIT_COLUMNS
from caretrail.features.scopes import get_latest_windows, build_window_grid
from caretrail.features.standard import window_table
from caretrail.frames import Tables
from caretrail.models.boosting import BoostingConfig
from caretrail.models.risk import RiskModel
from caretrail.plans.training.examples import (
    CLASS_WEIGHTED_TREES,
    MODEL_DIR_NAME,
    to_examples,
    train_and_save,
)
from caretrail.schema import CONCEPT, DEATH, DOMAINS, DRUG, LOAD_SEQ, VISIT, Table
from caretrail.sources import filesystem
from caretrail.sources.deliveries import LINE_KEY, load_delivery
from caretrail.sources.outputs import OutputFolder
from caretrail.sources.tables import InputFolder
from caretrail.streaming import tables as maintained
from caretrail.streaming.feeds import (
    BACKFILL_BATCHES,
    build_revision_feed,
    build_table_feed,
)
from caretrail.streaming.merges import DrugWindowTable, MergedTable


def _open_feeds(
    tables: InputFolder,
    output: OutputFolder,
    batches: int,
    columns: Mapping[Table, Sequence[str]],
) -> Tables:
    def build_named_feed(table: Table) -> tuple[str, DataFrame]:
        return table.name, build_table_feed(
            tables, table, output, batches, columns[table]
        )

    return dict(map_concurrently(output.spark, build_named_feed, columns))


def stream_window_visits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Incrementally update visit counts per person and 180-day window from the visit feed."""
    tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "window_visits")
    visits = build_table_feed(tables, VISIT, output, batches, VISIT_COLUMNS)
    return maintained.window_visits(
        visits, tables[CONCEPT.name], output.path("window_visits")
    ).catch_up()


def stream_window_codes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Aggregate the four event feeds into one table of allow-listed indicators per person and window."""
    tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "window_codes")
    columns = {
        domain.table: ("person_id", domain.table.date_column, domain.code, domain.type)
        for domain in DOMAINS
    }
    feeds, allow_list = run_concurrently(
        spark,
        lambda: _open_feeds(tables, output, batches, columns),
        lambda: AllowList.read(tables),
    )
    return maintained.build_window_codes_table(
        feeds, allow_list, output.path("window_codes")
    ).catch_up()


def stream_clean_drugs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Deduplicate an out-of-order feed into the cleaned drug table, and quarantine rows with a null id."""
    output = OutputFolder(spark, output_dir, "clean_drugs")
    feed = build_table_feed(InputFolder(spark, input_dir), DRUG, output, batches)
    drugs = maintained.build_deduplicated_table(
        feed, DRUG, output.path("clean_drugs")
    ).catch_up()
    prescription_columns = (
        "drug_concept_id",
        DRUG.date_column,
        "quantity",
        "days_supply",
    )
    return drugs.select(
        DRUG.key, "person_id", *prescription_columns, VISIT.key, LOAD_SEQ
    )


def stream_lookback_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Incrementally update each person's latest visit and care utilization in its 180-day lookback window."""
    output = OutputFolder(spark, output_dir, "lookback_state")
    visits = build_table_feed(
        InputFolder(spark, input_dir), VISIT, output, batches, VISIT_COLUMNS
    )
    return maintained.build_lookback_visits_table(
        visits, output.path("lookback_state")
    ).catch_up()


def stream_outcome_labels(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Label visit dates from the visit and death feeds, updating labels for late-arriving death records."""
    output = OutputFolder(spark, output_dir, "outcome_labels")
    columns = {table: ("person_id", table.date_column) for table in (VISIT, DEATH)}
    visits, deaths = _open_feeds(
        InputFolder(spark, input_dir), output, batches, columns
    ).values()
    return maintained.build_visit_labels_table(
        visits, deaths, output.path("outcome_labels")
    ).catch_up()


def _get_window_origin(tables: InputFolder, output: OutputFolder) -> date | None:
    """Load the window origin, or compute and save it, so window ids stay stable when earlier visits arrive."""
    if filesystem.exists(output.spark, output.path("window_origin.json")):
        return date.fromisoformat(output.read_json("window_origin"))
    if origin := build_window_grid(tables).origin:
        output.write_json(origin.isoformat(), "window_origin")
    return origin


def stream_risk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    boosting_config: BoostingConfig = CLASS_WEIGHTED_TREES,
) -> DataFrame:
    """Score incoming feature rows with the saved model, and keep each patient's latest risk score.

    The first run trains the model. Every run rebuilds the features and publishes new and changed rows to
    the feed. `batch_score` is the batch prediction for the same row, for checking batch/streaming parity.
    """
    tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "risk_scores")
    windows = output.write_table(
        window_table(tables, origin=_get_window_origin(tables, output)), "windows"
    )
    if not RiskModel.is_saved(spark, output.path(MODEL_DIR_NAME)):
        train_and_save(to_examples(windows), output, boosting_config)
    model = RiskModel.load(spark, output.path(MODEL_DIR_NAME))
    features = windows.drop(LABEL)
    feed = build_revision_feed(
        features, ["person_id", "window_id"], output, "feeds/windows", batches
    )
    risks = (
        maintained.build_latest_risks_table(feed, model, output.path("latest_risks"))
        .catch_up()
        .drop("revision")
    )
    batch_scores = model.score(get_latest_windows(features), "batch_score").select(
        "person_id", "batch_score"
    )
    return risks.join(batch_scores, "person_id", "left")


def merge_visit_delivery(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered visit files into the stored visit table, keeping the first stored row per id.

    Returns every visit with its `origin` and the number of valid delivered rows skipped as duplicates.
    """
    tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "visit_merge")
    visits = MergedTable(spark, output.path("visits"), VISIT)
    load_name = f"loads/visits_{visits.next_version}"
    _, delivery = run_concurrently(
        spark,
        lambda: visits.initialize(tables[VISIT.name]),
        lambda: load_delivery(tables.delivery_lines(VISIT), VISIT, output, load_name),
    )
    visits.merge(delivery.accepted)

    merged = visits.rows.read()
    inserted_keys = merged.where("file_id IS NOT NULL").select(*LINE_KEY)
    duplicate_counts = (
        delivery.accepted.join(inserted_keys, list(LINE_KEY), "left_anti")
        .groupBy(VISIT.key)
        .count()
    )
    return merged.join(duplicate_counts, VISIT.key, "left").selectExpr(
        VISIT.key,
        "person_id",
        "visit_concept_id",
        "visit_start_date",
        "visit_end_date",
        "IF(file_id IS NULL, 'stored', 'delivered') AS origin",
        *LINE_KEY,
        "nvl(count, 0) AS ignored_offers",
    )


def refresh_window_drugs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored drug features from unprocessed files, writing only the affected windows."""
    tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "drug_windows")
    windows = DrugWindowTable(spark, output.path("drug_windows"))
    pending_lines = windows.unapplied(tables.delivery_lines(DRUG))
    _, delivery = run_concurrently(
        spark,
        lambda: windows.initialize(tables[DRUG.name]),
        lambda: load_delivery(
            pending_lines, DRUG, output, f"loads/drugs_{windows.next_version}"
        ),
    )
    windows.apply(delivery.accepted, delivery.lines)
    return windows.read()
