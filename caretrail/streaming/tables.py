"""Tables that are incrementally maintained from streaming feeds.

Late data is always accepted, so no query uses a watermark, and results are independent of arrival
order, batch boundaries and restarts. Small per-key state lives in Spark's state store, and the query
emits the changed keys. State that consists of full rows, or is unbounded per person, lives in a
stored table, from which each micro-batch reads only the affected buckets.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caretrail.features.allow_list import AllowList
from caretrail.features.builder import earliest_deaths
from caretrail.features.scopes import get_last_visits
from caretrail.frames import Tables, union_all
from caretrail.functions.dates import (
    FIXED_GRID,
    HORIZON_DAYS,
    WINDOW_DAYS,
    WindowGrid,
    outcome_label,
    visit_duration_days,
    is_within_days,
)
from caretrail.functions.indicators import indicator_name
from caretrail.functions.numbers import sum_or_zero
from caretrail.models.risk import RiskModel
from caretrail.operators.cleaning import clean_table, last_per_key
from caretrail.operators.codes import union_events
from caretrail.operators.concepts import (
    VISIT_TYPE_COUNTS,
    ConceptNameLookup,
    visit_type_count_aggs,
)
from caretrail.operators.joins import skew_join
from caretrail.schema import LOAD_SEQ, Table
from caretrail.session import session_settings
from caretrail.sources import filesystem
from caretrail.sources.keyed_table import KeyedTable

# Without a watermark, state is never evicted, so it must be kept off the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Queries starting concurrently would save and restore each other's temporary config instead of the caller's.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamingTable:
    """A source stream, its target table, and the function that applies each micro-batch.

    The batch ID is used as the table version, so a batch replayed after a restart overwrites its own
    output. Together with the checkpoint, this gives exactly-once semantics.
    """

    stream: DataFrame
    table: KeyedTable
    apply_batch: Callable[[DataFrame, int], object]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query. Trigger every `interval` (e.g. `5 minutes`), or process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self.apply_batch)
            .trigger(**trigger)
        )
        with _QUERY_START_LOCK, session_settings(
            self.stream.sparkSession, _ROCKSDB_STATE_CONF
        ):
            return writer.start(
                checkpointLocation=filesystem.join(self.table.path, "checkpoint")
            )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the updated table."""
        self.start().awaitTermination()
        return self.table.read()


def _build_upsert_table(
    updates_df: DataFrame, keys: Sequence[str], path: str
) -> StreamingTable:
    ddl = ", ".join(f"{name} {data_type}" for name, data_type in updates_df.dtypes)
    table = KeyedTable(updates_df.sparkSession, path, ddl, keys)
    return StreamingTable(updates_df, table, table.upsert)


def window_visits(
    visits_df: DataFrame,
    concept_df: DataFrame,
    path: str,
    grid: WindowGrid = FIXED_GRID,
) -> StreamingTable:
    """Build a streaming table of visit counts, length of stay and recency per person and window.

    Exact distinct counts need every visit ID, so a state table holds partial aggregates per ID and window.
    """
    spark = visits_df.sparkSession
    keys = ["person_id", "window_id"]
    recency_col = "days_since_latest_visit"
    state_keys = [*keys, "visit_occurrence_id"]
    sum_cols = [*VISIT_TYPE_COUNTS, "visit_duration"]
    metrics_ddl = f"{', '.join(f'{name} long' for name in sum_cols)}, {recency_col} int"
    merge_aggs = [
        *[F.sum(name).alias(name) for name in ("visit_rows", *sum_cols)],
        F.min(recency_col).alias(recency_col),
    ]
    state_table = KeyedTable(
        spark,
        filesystem.join(path, "ledger"),
        f"person_id long, window_id int, visit_occurrence_id long, visit_rows long, {metrics_ddl}",
        retain=lambda state_df: state_df.groupBy(*state_keys).agg(*merge_aggs),
        bucket_by="person_id",
    )
    ddl = f"person_id long, window_id int, visit_rows long, number_of_visits long, {metrics_ddl}"
    table = KeyedTable(spark, path, ddl, keys)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs_df = batch_df.groupBy(*state_keys).agg(
            F.count("*").alias("visit_rows"),
            *visit_type_count_aggs(),
            sum_or_zero(visit_duration_days()).alias("visit_duration"),
            grid.days_left(F.max("visit_start_date")).alias(recency_col),
        )
        changed_keys_df = (
            state_table.upsert(partial_aggs_df, batch_id).select(*keys).distinct()
        )
        grouped = skew_join(
            state_table.read_changed(batch_id), changed_keys_df, keys, "left_semi"
        ).groupBy(*keys)
        visit_count = F.count_distinct("visit_occurrence_id").alias("number_of_visits")
        table.upsert(grouped.agg(visit_count, *merge_aggs), batch_id)

    windowed_df = visits_df.where("visit_start_date IS NOT NULL").withColumn(
        "window_id", grid.window_of("visit_start_date")
    )
    return StreamingTable(
        ConceptNameLookup(concept_df).with_visit_name(windowed_df), table, apply_batch
    )


def build_window_codes_table(
    feeds: Tables, allow_list: AllowList, path: str, grid: WindowGrid = FIXED_GRID
) -> StreamingTable:
    """Aggregate four event feeds into the count and date range per person, window and allow-listed indicator."""
    events_df = union_events(allow_list.applied_to(feeds)).dropna(
        subset=["day", "concept_id"]
    )
    feature = indicator_name("domain", F.lit("concept"), "concept_id")
    keys = ["person_id", "window_id", "feature"]
    counts_df = (
        events_df.withColumns({"window_id": grid.window_of("day"), "feature": feature})
        .groupBy(*keys)
        .agg(
            F.count("*").alias("event_rows"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    return _build_upsert_table(counts_df, keys, path)


def get_quarantine_table(spark: SparkSession, table: Table, path: str) -> KeyedTable:
    """Return the table of null-key rows quarantined by `build_deduplicated_table` at `path`."""
    return KeyedTable(spark, filesystem.join(path, "quarantine"), table.ddl)


def build_deduplicated_table(
    feed_df: DataFrame, table: Table, path: str
) -> StreamingTable:
    """Apply `clean_table` incrementally. A late row with a lower `load_seq` replaces the stored row.

    The target table doubles as the deduplication state. Each batch reads only its keys and their `load_seq`.
    """
    key = table.key
    target_table = KeyedTable(
        feed_df.sparkSession,
        path,
        table.ddl,
        [key] if table.deduplicated else [],
        bucket_by=key,
    )
    quarantine_table = get_quarantine_table(feed_df.sparkSession, table, path)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = clean_table(batch_df, table)
        if table.deduplicated:
            existing_df = (
                target_table.matching(batch_df.select(key), batch_id - 1)
                .select(key, LOAD_SEQ)
                .toDF("_key", "_seq")
            )
            incoming_df = incoming_df.join(
                existing_df, F.expr(f"_key = {key} AND _seq <= {LOAD_SEQ}"), "left_anti"
            )
        target_table.upsert(incoming_df, batch_id)
        quarantine_table.upsert(batch_df.where(f"{key} IS NULL"), batch_id)

    return StreamingTable(feed_df, target_table, apply_batch)


def build_latest_risks_table(
    features_df: DataFrame, model: RiskModel, path: str
) -> StreamingTable:
    """Score a feature stream and keep each person's score for the latest `revision` of their highest window."""
    scores_df = model.score(features_df).select(
        "person_id", "window_id", "revision", "score"
    )
    return _build_upsert_table(
        last_per_key(scores_df, ["person_id"], ["window_id", "revision"]),
        ["person_id"],
        path,
    )


def build_lookback_visits_table(
    visits_df: DataFrame, path: str, lookback_days: int = WINDOW_DAYS
) -> StreamingTable:
    """Build a streaming table of each person's last visit date and utilization in the `lookback_days` up to it."""

    def filter_to_lookback(state_df: DataFrame) -> DataFrame:
        anchored_df = skew_join(
            state_df, get_last_visits(state_df), "person_id", "inner"
        )
        return anchored_df.where(
            is_within_days("visit_start_date", "anchor_date", lookback_days)
        )

    # Anchor dates only move forward, so rows that leave the lookback window can be dropped during compaction.
    state_table = KeyedTable(
        visits_df.sparkSession,
        filesystem.join(path, "ledger"),
        "person_id long, visit_start_date date, visit_occurrence_id long, visit_rows long, days long",
        retain=lambda state_df: filter_to_lookback(state_df).drop("anchor_date"),
        bucket_by="person_id",
    )
    table = KeyedTable(
        visits_df.sparkSession,
        path,
        "person_id long, anchor_date date, visit_rows long, number_of_visits long, visit_duration long",
        ["person_id"],
    )
    state_keys = ["person_id", "visit_start_date", "visit_occurrence_id"]

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs_df = batch_df.groupBy(*state_keys).agg(
            F.count("*").alias("visit_rows"), F.sum("days").alias("days")
        )
        changed_keys_df = (
            state_table.upsert(partial_aggs_df, batch_id).select("person_id").distinct()
        )
        summary_df = (
            filter_to_lookback(
                skew_join(
                    state_table.read_changed(batch_id),
                    changed_keys_df,
                    "person_id",
                    "left_semi",
                )
            )
            .groupBy("person_id", "anchor_date")
            .agg(
                F.sum("visit_rows").alias("visit_rows"),
                F.count_distinct("visit_occurrence_id").alias("number_of_visits"),
                sum_or_zero("days").alias("visit_duration"),
            )
        )
        table.upsert(summary_df, batch_id)

    durations_df = visits_df.where("visit_start_date IS NOT NULL").select(
        *state_keys, visit_duration_days().alias("days")
    )
    return StreamingTable(durations_df, table, apply_batch)


def build_visit_labels_table(
    visits_df: DataFrame,
    deaths_df: DataFrame,
    path: str,
    horizon_days: int = HORIZON_DAYS,
) -> StreamingTable:
    """Label the outcome per person and visit date, and update it when a new or earlier death date arrives."""
    spark = visits_df.sparkSession
    keys = ["person_id", "visit_start_date"]
    state_path = filesystem.join(path, "ledger")
    ddl = "person_id long, visit_start_date date, death_date date, label int"
    deaths_table = KeyedTable(
        spark,
        state_path,
        "person_id long, death_date date",
        (),
        earliest_deaths,
        "person_id",
    )
    table = KeyedTable(spark, path, ddl, keys, bucket_by="person_id")
    label = outcome_label("visit_start_date", "death_date", horizon_days)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_deaths_df = deaths_table.upsert(
            earliest_deaths(batch_df.where("death_date IS NOT NULL")), batch_id
        )
        stale_labels_df = (
            table.read(batch_id - 1, around=new_deaths_df)
            .join(
                new_deaths_df.withColumnRenamed("death_date", "reported_date"),
                "person_id",
            )
            .where("death_date IS NULL OR reported_date < death_date")
        )
        affected_keys_df = (
            batch_df.where("visit_start_date IS NOT NULL")
            .select(*keys)
            .union(stale_labels_df.select(*keys))
        )
        known_deaths_df = earliest_deaths(deaths_table.read(batch_id, around=batch_df))
        joined_df = affected_keys_df.distinct().join(
            known_deaths_df, "person_id", "left"
        )
        table.upsert(joined_df.withColumn("label", label), batch_id)

    events_df = union_all(
        [visits_df.select(*keys), deaths_df.select("person_id", "death_date")]
    )
    return StreamingTable(events_df, table, apply_batch)
