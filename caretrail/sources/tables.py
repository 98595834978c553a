"""Read clinical tables, delivery files and side files from an input folder."""

from collections.abc import Iterator, Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.frames import create_local_df
from caretrail.functions.parsing import unquote_csv_field, parse_or_fail, split_record
from caretrail.operators.joins import skew_join
from caretrail.operators.ordering import with_row_number
from caretrail.schema import LOAD_SEQ, TABLES, Field, Table
from caretrail.sources import filesystem
from caretrail.sources.csv_records import has_quoted_line_breaks, read_records
from caretrail.sources.outputs import CSV_OPTIONS, ROW_IN_PARTITION_MASK

DELIVERY_LINE_DDL = "file_id bigint, table_name string, line_no bigint, line string"
SIDE_FILE_DDL = "file_name string, line_no bigint, line string"


def read_parquet_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet files with the table's schema. Columns are resolved by name; missing ones are null."""
    return spark.read.schema(table.ddl).parquet(path)


def read_csv_header(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    return spark.read.options(**CSV_OPTIONS).csv(list(paths)).columns


def _read_multiline_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files with quoted line breaks as string columns, plus each record's `_line_no`."""
    header = read_csv_header(spark, paths)
    records_df = read_records(spark, paths).withColumn(
        "fields", split_record(F.col("text"))
    )
    if (
        records_df.where("is_header")
        .select(F.replace("text", F.lit('"')))
        .distinct()
        .count()
        > 1
    ):
        raise ValueError(f"the headers of {', '.join(paths)} differ")
    malformed_error = F.raise_error(
        F.format_string(f"line %d is no CSV record of {len(header)} fields", "line_no")
    )
    validated_fields = F.when(
        F.size("fields") == len(header), F.col("fields")
    ).otherwise(malformed_error)
    validated_df = records_df.where("NOT is_header").withColumn(
        "fields", validated_fields
    )
    field_cols = [
        unquote_csv_field(f"fields[{index}]").alias(name)
        for index, name in enumerate(header)
    ]
    return validated_df.select(*field_cols, F.col("line_no").alias("_line_no"))


def read_csv_table(
    spark: SparkSession, paths: Sequence[str], table: Table, multiline: bool = True
) -> DataFrame:
    """Read trusted CSV files with the table's schema. Columns are resolved by name; missing ones are null.

    All files must have the same header, and a malformed value fails the job; use `sources.deliveries`
    for untrusted files. If `load_seq` is missing, it is derived from file name order, then row order.
    Large files are split across tasks. Pass `multiline=False` if no value contains a line break,
    to skip the scan that checks for them.
    """
    if multiline and has_quoted_line_breaks(spark, paths):
        raw_df = _read_multiline_records(spark, paths)
    else:
        raw_df = spark.read.options(
            **CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
        ).csv(list(paths))
    source_columns = set(raw_df.columns)
    if table.sequenced and LOAD_SEQ not in source_columns:
        raw_df = (
            raw_df.withColumnRenamed("_line_no", LOAD_SEQ)
            if "_line_no" in source_columns
            else _with_load_seq(raw_df)
        )

    def cast_field(field: Field) -> Column:
        if field.name in source_columns:
            return parse_or_fail(field.name, field.type)
        return (
            F.col(LOAD_SEQ) if field.name == LOAD_SEQ else F.lit(None).cast(field.type)
        )

    return raw_df.select(
        *[cast_field(field).alias(field.name) for field in table.stored_fields]
    )


def _with_load_seq(df: DataFrame) -> DataFrame:
    """Bit-pack file rank, partition ID and row index into `load_seq`. A file's splits are scanned in order."""
    files = sorted(df.inputFiles())
    if len(files) <= 1:
        return df.withColumn(LOAD_SEQ, F.monotonically_increasing_id())
    partition_bits = df.rdd.getNumPartitions().bit_length() + 1
    row_bits = min(33, 63 - len(files).bit_length() - partition_bits)
    ranks_df = create_local_df(
        df.sparkSession, list(enumerate(files)), "_rank bigint, _file string"
    )
    indexed_df = df.select(
        "*",
        F.input_file_name().alias("_file"),
        F.spark_partition_id().cast("bigint").alias("_partition"),
        F.monotonically_increasing_id().bitwiseAND(ROW_IN_PARTITION_MASK).alias("_row"),
    )
    in_range = (F.col("_partition") < 1 << partition_bits) & (
        F.col("_row") < 1 << row_bits
    )
    packed_seq = F.shiftleft(
        F.shiftleft("_rank", partition_bits) + F.col("_partition"), row_bits
    ) + F.col("_row")
    overflow_error = F.raise_error(
        "too many rows to derive load_seq from; send it as a column"
    )
    return skew_join(indexed_df, ranks_df, "_file").withColumn(
        LOAD_SEQ, F.when(in_range, packed_seq).otherwise(overflow_error)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `(file_name, line_no, line)`, numbered from 1 per file regardless of input splits."""
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    return with_row_number(
        lines_df, ["_block", "_row"], "line_no", by=["file_name"]
    ).select("file_name", "line_no", "line")


class InputFolder(Mapping[str, DataFrame]):
    """Mapping from name to clinical table, for a folder of `<name>.parquet` or `<name>.csv` tables.

    Tables are opened lazily, so only those that a job reads need to exist. `person_filter` is an optional
    predicate on `person_id`, applied to every table that has that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        multiline_csv: bool | None = None,
        person_filter: Column | None = None,
    ):
        self.spark = spark
        self.root = str(path)
        if multiline_csv is None:
            multiline_csv = (
                spark.conf.get("spark.caretrail.csv.multiLine", "true").lower()
                == "true"
            )
        self._multiline_csv = multiline_csv
        self._people = person_filter
        self._opened: dict[str, DataFrame] = {}

    def _find(self, name: str) -> str | None:
        path = filesystem.join(self.root, name)
        return path if filesystem.exists(self.spark, path) else None

    def of_people(self, person_filter: Column) -> Self:
        return InputFolder(self.spark, self.root, self._multiline_csv, person_filter)

    def path_of(self, table: Table) -> str:
        for suffix in ("parquet", "csv", "csv.gz"):
            if path := self._find(f"{table.name}.{suffix}"):
                return path
        raise FileNotFoundError(
            f"{self.root} holds neither {table.name}.parquet nor {table.name}.csv"
        )

    def _open(self, table: Table) -> DataFrame:
        path = self.path_of(table)
        if path.endswith(".parquet"):
            df = read_parquet_table(self.spark, path, table)
        else:
            df = read_csv_table(self.spark, [path], table, self._multiline_csv)
        return (
            df.where(self._people)
            if self._people is not None and "person_id" in table.columns
            else df
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(TABLES[name])
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def scan(
        self, name: str, columns: Sequence[str], limit: int | None = None
    ) -> DataFrame:
        """Select the given columns of a table, optionally capped at `limit` rows for a preview."""
        df = self[name].select(*columns)
        return df if limit is None else df.limit(limit)

    def side_file(self, file_name: str) -> DataFrame:
        """Read a file in the folder as `(file_name, line_no, line)`, falling back to `side_file.parquet`."""
        if path := self._find(file_name):
            return read_lines(self.spark, path).withColumn(
                "file_name", F.lit(file_name)
            )
        lines_df = self.spark.read.schema(SIDE_FILE_DDL).parquet(
            filesystem.join(self.root, "side_file.parquet")
        )
        return lines_df.where(F.col("file_name") == file_name)

    def delivery_lines(self, table: Table) -> DataFrame:
        """Read a table's CSV delivery files as `(file_id, line_no, line)`. Line 1 is each file's header.

        Reads `deliveries/<table>/<file_id>.csv`, falling back to the copy in `delivery_line.parquet`.
        """
        if path := self._find(f"deliveries/{table.name}"):
            file_lines_df = read_lines(self.spark, path).withColumn(
                "file_id", F.substring_index("file_name", ".", 1)
            )
            return file_lines_df.select(
                parse_or_fail("file_id", "bigint").alias("file_id"), "line_no", "line"
            )
        path = filesystem.join(self.root, "delivery_line.parquet")
        lines_df = self.spark.read.schema(DELIVERY_LINE_DDL).parquet(path)
        return lines_df.where(
            (F.col("table_name") == table.name) | (F.col("line_no") == 1)
        ).drop("table_name")
