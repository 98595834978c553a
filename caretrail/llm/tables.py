"""Helpers for materializing intermediate tables in shared storage and joining results back to a corpus."""

import uuid
from collections.abc import Callable
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.session import session_settings
from caretrail.sources import filesystem
from caretrail.sources.outputs import OutputFolder
from caretrail.sources.workspace import new_temp_path, staged

# Broadcast up to this many fixed-width keys to avoid shuffling the corpus.
BROADCAST_MAX_KEYS = 500_000

# Make Spark delete a write's shuffle files as soon as it finishes, instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(filesystem.join(input_dir, f"{name}.parquet"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and keep it in shared storage for the lifetime of the application."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return staged(df)


def _written(df: DataFrame, path: str, **options: str) -> DataFrame:
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_or_build_table(
    output: OutputFolder, name: str, input_dir: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Load a persistent table, building it from `input_dir` unless a previous run completed it.

    Each attempt writes to a new subdirectory, then commits by writing `<name>.json` with the `table` name and
    its `rows` count. Nothing is overwritten, and partial output from a failed attempt is never read.
    """
    spark = output.spark
    input_path = filesystem.qualify_path(output.spark, input_dir)
    if not filesystem.exists(spark, output.path(f"{name}.json")):
        table_name = f"{name}-{uuid.uuid4().hex}.parquet"
        row_count = _written(build_fn(), output.path(table_name)).count()
        output.report(
            {"input": input_path, "table": table_name, "rows": row_count}, name
        )
    metadata = output.read_json(name)
    if metadata["input"] != input_path:
        raise ValueError(f"{output.root} holds the results for {metadata['input']}")
    return spark.read.parquet(output.path(metadata["table"]))


class ScratchDir:
    """Context manager for a temporary directory of tables in shared storage, deleted on exit.

    Writing a table truncates its lineage, and the data survives executor loss.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_temp_path(spark, "scratch")
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        fs, path = filesystem.resolve_path(self._spark, self._folder)
        fs.delete(path, True)

    def table(self, df: DataFrame, **options: str) -> DataFrame:
        return _written(
            df, filesystem.join(self._folder, str(next(self._numbers))), **options
        )


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that all operators expect, plus any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def row_key() -> Column:
    """Hash `doc_id` and `text` to distinguish rows with duplicate or null ids. Exact duplicates share a key."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias(
        "row_key"
    )


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def is_broadcastable(keys: DataFrame) -> bool:
    return keys.count() <= BROADCAST_MAX_KEYS


def _join_on_row_key(
    docs: DataFrame, results: DataFrame, name: str, how: str, broadcast: bool
) -> DataFrame:
    """Join on `doc_id` and `row_key`, with the columns of `results` nested in the struct column `name`."""
    nested = results.select(F.struct("*").alias(name))
    join_condition = F.col("doc_id").eqNullSafe(F.col(name)["doc_id"]) & (
        row_key() == F.col(name)["row_key"]
    )
    return docs.join(F.broadcast(nested) if broadcast else nested, join_condition, how)


def semi_join_rows(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the rows of `docs` that match the materialized `results` on `doc_id` and `row_key`."""
    keys = results.select("doc_id", "row_key")
    return _join_on_row_key(
        docs,
        keys,
        make_unique_column_name(docs, "key"),
        "left_semi",
        is_broadcastable(keys),
    )


def anti_join_rows(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the rows of `docs` that do not match the materialized `results` on `doc_id` and `row_key`."""
    keys = results.select("doc_id", "row_key")
    return _join_on_row_key(
        docs,
        keys,
        make_unique_column_name(docs, "key"),
        "left_anti",
        is_broadcastable(keys),
    )


def left_join_as_struct(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left join the materialized `results` as the struct column `name`, which is null for unmatched rows.

    If `results` is small enough to broadcast its keys, only the matched rows are shuffled.
    """
    if not is_broadcastable(results):
        return _join_on_row_key(docs, results, name, "left", broadcast=False)
    matched = _join_on_row_key(
        semi_join_rows(docs, results), results, name, "left", broadcast=False
    )
    return matched.union(anti_join_rows(docs, results).withColumn(name, F.lit(None)))
