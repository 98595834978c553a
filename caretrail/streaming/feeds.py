"""Streaming file sources over input folders and job-managed feeds."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caretrail.operators.cleaning import last_per_key
from caretrail.operators.ordering import with_row_number
from caretrail.schema import LOAD_SEQ, Table
from caretrail.sources import filesystem
from caretrail.sources.outputs import OutputFolder
from caretrail.sources.tables import (
    InputFolder,
    read_csv_header,
    read_csv_table,
    read_parquet_table,
)
from caretrail.sources.workspace import staged

BACKFILL_BATCHES = 3
MAX_FILES_PER_BATCH = 1000


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream a folder's existing and new Parquet files, at most `files_per_batch` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _read_feed_in_batches(
    spark: SparkSession, path: str, schema: StructType, batches: int
) -> DataFrame:
    """Stream a feed, splitting its backlog into about `batches` micro-batches of at most `MAX_FILES_PER_BATCH` files."""
    num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return read_feed(
        spark,
        path,
        schema,
        min(max(1, math.ceil(num_files / batches)), MAX_FILES_PER_BATCH),
    )


class _ManagedFeed:
    """An append-only feed in the output folder, with one numbered segment per run.

    A segment is committed to the log after it is written and before any stream reads it. A segment left
    uncommitted by an interrupted run has therefore not been read, and the next run overwrites it.
    """

    def __init__(self, output: OutputFolder, name: str, batches: int):
        self._output = output
        self._name = name
        self._batches = batches
        self._files = output.path(f"{name}/rows/*")
        log_files = filesystem.list_directory(output.spark, output.path(f"{name}/log"))
        self.log = [
            output.read_json(f"{name}/log/{log_file.removesuffix('.json')}")
            for log_file in log_files
        ]

    def append(self, df: DataFrame, sources: dict | None = None) -> None:
        segment_id = f"{len(self.log):010d}"
        row_count = df.count()
        writer = df.write.option(
            "maxRecordsPerFile", max(1, math.ceil(row_count / self._batches))
        )
        writer.parquet(
            self._output.path(f"{self._name}/rows/{segment_id}"), mode="overwrite"
        )
        self.log.append({"rows": row_count, "sources": sources or {}})
        self._output.write_json(self.log[-1], f"{self._name}/log/{segment_id}")

    def logged_rows(self, schema: StructType) -> DataFrame:
        paths = [
            self._output.path(f"{self._name}/rows/{segment_id:010d}")
            for segment_id in range(len(self.log))
        ]
        return self._output.spark.read.schema(schema).parquet(*paths)

    def stream(self, schema: StructType) -> DataFrame:
        return _read_feed_in_batches(
            self._output.spark, self._files, schema, self._batches
        )


def build_revision_feed(
    df: DataFrame,
    keys: Sequence[str],
    output: OutputFolder,
    name: str,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the inserted and updated rows of a table that is fully rebuilt on every run.

    `revision` is the number of the run that emitted the row, so the highest revision per key is current.
    """
    feed = _ManagedFeed(output, name, batches)
    fingerprint = F.sha2(F.to_json(F.struct(*df.columns)), 256)
    current_df = df.withColumns(
        {"fingerprint": fingerprint, "revision": F.lit(len(feed.log))}
    )
    previous_df = last_per_key(
        feed.logged_rows(current_df.schema).select(*keys, "fingerprint", "revision"),
        keys,
        ["revision"],
    )
    feed.append(current_df.join(previous_df, [*keys, "fingerprint"], "left_anti"))
    return feed.stream(current_df.drop("fingerprint").schema)


def build_table_feed(
    tables: InputFolder,
    table: Table,
    output: OutputFolder,
    batches: int = BACKFILL_BATCHES,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Stream the given `columns` of an input table (all by default) with their declared types.

    A Parquet directory is read in place. For any other format, each run copies new files into a managed
    feed and raises an error if a previously ingested file has changed. CSV rows without a `load_seq` are
    numbered in arrival order.
    """
    spark, path, columns = (
        tables.spark,
        tables.path_of(table),
        list(columns or table.columns),
    )
    schema, is_parquet = StructType.fromDDL(table.ddl), path.endswith(".parquet")
    schema = StructType([schema[name] for name in columns])
    if is_parquet and filesystem.is_directory(spark, path):
        return _read_feed_in_batches(spark, path, schema, batches)

    feed = _ManagedFeed(output, f"feeds/{table.name}", batches)
    file_stats = filesystem.get_file_stats(spark, path)
    ingested_files = {
        file: stats for entry in feed.log for file, stats in entry["sources"].items()
    }
    if changed_files := [
        file
        for file, stats in file_stats.items()
        if ingested_files.get(file, stats) != stats
    ]:
        raise ValueError(
            f"{changed_files[0]} has changed since it was read; new rows must come in new files"
        )
    if new_files := {
        file: stats for file, stats in file_stats.items() if file not in ingested_files
    }:
        df = (
            read_parquet_table(spark, path, table)
            if is_parquet
            else read_csv_table(spark, list(new_files), table)
        )
        df = df.select(*columns)
        if (
            LOAD_SEQ in columns
            and not is_parquet
            and LOAD_SEQ not in read_csv_header(spark, list(new_files))
        ):
            arrival_seq = F.col("position") + sum(entry["rows"] for entry in feed.log)
            df = (
                with_row_number(staged(df), [LOAD_SEQ])
                .withColumn(LOAD_SEQ, arrival_seq)
                .select(*columns)
            )
        feed.append(df, new_files)
    return feed.stream(schema)
