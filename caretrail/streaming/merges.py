"""Idempotent merges of delivery files into stored tables. Any step can be interrupted and retried."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.dates import FIXED_GRID, WindowGrid
from caretrail.operators.cleaning import clean_table, first_per_key
from caretrail.schema import DRUG, LOAD_SEQ, Table
from caretrail.sources import filesystem
from caretrail.sources.deliveries import LINE_KEY
from caretrail.sources.keyed_table import KeyedTable


class MergedTable:
    """A cleaned clinical table with insert-only merges of deliveries. Existing keys are never overwritten.

    Delivered rows record their source `file_id` and `line_no`, and have a null `load_seq`.
    """

    def __init__(self, spark: SparkSession, path: str, table: Table):
        self._table = table
        self.rows = KeyedTable(
            spark, path, f"{table.ddl}, file_id bigint, line_no bigint"
        )

    @property
    def next_version(self) -> int:
        return (self.rows.latest_version() or 0) + 1

    def initialize(self, df: DataFrame) -> None:
        """Clean and write the initial rows, unless the table is already initialized."""
        if self.rows.latest_version() is None:
            null_line_key = dict.fromkeys(LINE_KEY, F.lit(None).cast("bigint"))
            self.rows.upsert(clean_table(df, self._table).withColumns(null_line_key), 0)

    def merge(self, incoming_df: DataFrame) -> None:
        """Insert the first incoming row for each new key. Redelivered rows are ignored."""
        key = self._table.key
        existing_df = self.rows.matching(incoming_df.select(key))
        new_df = first_per_key(incoming_df, [key], LINE_KEY).join(
            existing_df, key, "left_anti"
        )
        self.rows.upsert(
            new_df.withColumn(LOAD_SEQ, F.lit(None).cast("bigint")), self.next_version
        )


class DrugWindowTable:
    """Drug use aggregates per person and window. Deliveries update only the affected windows.

    Each feature version has a matching version in the applied-files log, which is written second and acts
    as the commit log: an uncommitted feature version is overwritten by the next attempt.
    """

    _KEYS = ("person_id", "window_id")

    def __init__(self, spark: SparkSession, path: str, grid: WindowGrid = FIXED_GRID):
        self._grid = grid
        self._features = KeyedTable(
            spark,
            filesystem.join(path, "features"),
            "person_id bigint, window_id int, stored_rows bigint, delivered_rows bigint, "
            "quantity decimal(38,10), latest date",
            self._KEYS,
        )
        self.applied_files = KeyedTable(
            spark, filesystem.join(path, "applied_files"), "file_id bigint"
        )

    @property
    def next_version(self) -> int:
        return (self.applied_files.latest_version() or 0) + 1

    def _as_features(self, drugs_df: DataFrame, delivered: bool) -> DataFrame:
        return drugs_df.where(F.col(DRUG.date_column).isNotNull()).select(
            "person_id",
            self._grid.window_of(DRUG.date_column).alias("window_id"),
            F.lit(int(not delivered)).alias("stored_rows"),
            F.lit(int(delivered)).alias("delivered_rows"),
            "quantity",
            F.col(DRUG.date_column).alias("latest"),
        )

    def _combined(self, features_df: DataFrame) -> DataFrame:
        sum_aggs = [
            F.sum(name).alias(name)
            for name in ("stored_rows", "delivered_rows", "quantity")
        ]
        return features_df.groupBy(*self._KEYS).agg(
            *sum_aggs, F.max("latest").alias("latest")
        )

    def initialize(self, drugs_df: DataFrame) -> None:
        """Write the initial features from the drug table, unless they are already initialized."""
        if self._features.latest_version() is None:
            self._features.upsert(
                self._combined(self._as_features(drugs_df, delivered=False)), 0
            )

    def unapplied(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `file_id` has not been applied yet."""
        return df.join(self.applied_files.read(), "file_id", "left_anti")

    def apply(self, drugs_df: DataFrame, files_df: DataFrame) -> None:
        """Merge delivered rows, skipping already applied files, and log the `file_id`s in `files_df`."""
        version = self.next_version
        incoming_df = self._as_features(self.unapplied(drugs_df), delivered=True)
        affected_keys_df = incoming_df.select(*self._KEYS).distinct()
        existing_df = self._features.read(version - 1).join(
            affected_keys_df, list(self._KEYS), "left_semi"
        )
        self._features.upsert(
            self._combined(existing_df.unionByName(incoming_df)), version
        )
        self.applied_files.upsert(
            self.unapplied(files_df.select("file_id").distinct()), version
        )

    def read(self) -> DataFrame:
        """Return the committed features, with a `change` column showing how deliveries affected each row."""
        stored_count = F.col("stored_rows")
        delivered_count = F.col("delivered_rows")
        change_type = (
            F.when(stored_count == 0, "inserted")
            .when(delivered_count == 0, "unchanged")
            .otherwise("updated")
        )
        return self._features.read(self.next_version - 1).select(
            *self._KEYS,
            (stored_count + delivered_count).alias("drug_rows"),
            F.expr("nvl(double(quantity), 0D) AS total_quantity_of_drugs"),
            self._grid.days_left("latest").alias("days_since_latest_drug_exposure"),
            change_type.alias("change"),
        )
