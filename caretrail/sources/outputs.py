"""The output directory for a job's tables, reports and models."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.frames import create_local_df
from caretrail.sources import filesystem
from caretrail.sources.workspace import new_temp_path

logger = logging.getLogger(__name__)

# RFC 4180: include a header, escape quotes by doubling them, and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Indicator matrices are mostly runs of zeros, which compress well even at the fastest gzip level.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Used for the largest tables: slightly slower than the default Parquet codec, but produces much smaller files.
COMPACT_CODEC = "zstd"

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
ROW_IN_PARTITION_MASK = (1 << 33) - 1

_MARKER_FILE = "_caretrail.json"


class OutputFolder:
    """Writes named job outputs. A rerun overwrites only the outputs with the same name.

    To avoid overwriting unrelated files, the directory at `path` must be new, empty, or previously
    written by a caretrail job. If no `path` is given, a new directory named after `job` is created
    under the shared root.
    """

    def __init__(self, spark: SparkSession, path: str | None, job: str = "output"):
        self.spark = spark
        self.root = str(path) if path else new_temp_path(spark, job)
        existing_names = filesystem.list_directory(spark, self.root)
        if not existing_names:
            filesystem.write_json(spark, self.path(_MARKER_FILE), {"created_by": job})
        elif _MARKER_FILE not in existing_names:
            raise FileExistsError(
                f"{self.root} holds files that no caretrail job wrote"
            )

    def path(self, name: str) -> str:
        if ".." in name.split("/"):
            raise ValueError(f"an output must stay inside its folder: {name}")
        return filesystem.join(self.root, name)

    def require_apart_from(self, input_dir: str) -> None:
        """Raise if this is the input directory, where outputs would overwrite input tables of the same name."""
        if filesystem.qualify_path(self.spark, self.root) == filesystem.qualify_path(
            self.spark, str(input_dir)
        ):
            raise ValueError("the output folder must differ from the input folder")

    def has_table(self, name: str) -> bool:
        """Return whether a previous write of the table completed successfully."""
        return filesystem.exists(self.spark, self.path(f"{name}.parquet/_SUCCESS"))

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(f"{name}.parquet"))

    def write_table(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Write a DataFrame to `<name>.parquet` and return the stored table."""
        path = self.path(f"{name}.parquet")
        df.write.parquet(
            path,
            mode="overwrite",
            partitionBy=list(partition_by) or None,
            compression=compression,
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def write_or_resume(
        self, build_df: Callable[[], DataFrame], name: str, resume: bool
    ) -> DataFrame:
        """Build and write a table, or reuse one completed by a previous run if `resume` is set."""
        return (
            self.read_table(name)
            if resume and self.has_table(name)
            else self.write_table(build_df(), name)
        )

    def write_clustered(
        self, df: DataFrame, name: str, sort_columns: Sequence[str]
    ) -> DataFrame:
        """Write a globally sorted table, so that Parquet statistics enable data skipping.

        The source partition ID is a tiebreaker for range partitioning, so a skewed key is spread
        across several adjacent files rather than written by a single task.
        """
        ranged_df = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
            *sort_columns, "_origin"
        )
        return self.write_table(
            ranged_df.drop("_origin").sortWithinPartitions(*sort_columns),
            name,
            compression=COMPACT_CODEC,
        )

    def write_view(
        self, df: DataFrame, name: str, compression: str | None = None
    ) -> DataFrame:
        """Write a table and register it as a temporary view with the same name."""
        stored_df = self.write_table(df, name, compression=compression)
        stored_df.createOrReplaceTempView(name)
        return stored_df

    def write_csv(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write CSV files with headers to the directory `<name>.csv` and read them back."""
        path = self.path(f"{name}.csv")
        df.write.options(**CSV_OPTIONS).partitionBy(*partition_by).csv(
            path, mode="overwrite"
        )
        has_string_columns = any(data_type == "string" for _, data_type in df.dtypes)
        return self.spark.read.options(**CSV_OPTIONS, multiLine=has_string_columns).csv(
            path, df.schema
        )

    def write_json(self, document: object, name: str) -> None:
        filesystem.write_json(self.spark, self.path(f"{name}.json"), document)

    def report(self, results: object, name: str) -> None:
        """Log a job's results and write them to `<name>.json`."""
        logger.info("%s: %s", name, results)
        self.write_json(results, name)

    def read_json(self, name: str):
        return filesystem.read_json(self.spark, self.path(f"{name}.json"))

    def write_lines(self, lines: DataFrame, file_name: str, gzip: bool = False) -> str:
        """Write a single text column, one file per partition, and return the directory path."""
        path = self.path(file_name)
        options = _GZIP_OPTIONS if gzip else {}
        lines.write.mode("overwrite").options(maxRecordsPerFile=0, **options).text(path)
        return path

    def write_headed_lines(
        self, header: str, lines: DataFrame, file_name: str, gzip: bool = False
    ) -> str:
        """Like `write_lines`, but prepend `header` to each file. Empty input produces a header-only file."""
        is_first_row = (
            F.monotonically_increasing_id().bitwiseAND(ROW_IN_PARTITION_MASK) == 0
        )
        with_header = lines.toDF("line").select(
            F.concat(F.when(is_first_row, header + "\n").otherwise(""), "line")
        )
        path = self.write_lines(with_header, file_name, gzip)
        if self.spark.read.text(path).isEmpty():
            self.write_lines(
                create_local_df(self.spark, [(header,)], "line string"), file_name, gzip
            )
        return path
