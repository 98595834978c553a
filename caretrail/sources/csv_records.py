"""Parallel reader for RFC 4180 CSV files whose quoted values may contain line breaks.

Spark reads a multiline CSV file in a single task because it cannot tell whether an input split starts inside
quotes. However, a position is inside quotes if and only if an odd number of quotes precede it in the file.
A first pass therefore counts the quotes in each split, so that each split can assemble its records independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.sources.workspace import staged

_SPLIT_KEYS = ["file", "split"]
_CONCAT_LINES_SQL = (
    "array_join(sort_array(collect_list(struct(line_no, text))).text, '\\n') AS text"
)


def _read_split_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line with its input split and order within it. `odd` is 1 if the line's quote count is odd."""
    return spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS row",
        "value AS text",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
    )


def has_quoted_line_breaks(spark: SparkSession, paths: Sequence[str]) -> bool:
    return bool(_read_split_lines(spark, paths).agg(F.max("odd")).first()[0])


def _build_record_fragments(lines: DataFrame) -> DataFrame:
    """Group lines into one fragment per record and split. `first_line` is null if the record starts earlier."""
    # These windows are cheap because they process only one row per split.
    split_counts = lines.groupBy(*_SPLIT_KEYS).agg(
        F.count("*").alias("lines"), F.sum("odd").alias("odd")
    )
    split_offsets = split_counts.select(
        *_SPLIT_KEYS,
        (F.sum("lines").over(Window.orderBy(*_SPLIT_KEYS)) - F.col("lines")).alias(
            "lines_before"
        ),
        (
            F.sum("odd").over(Window.partitionBy("file").orderBy("split"))
            - F.col("odd")
        ).alias("odd_before"),
    )
    running_window = (
        Window.partitionBy(*_SPLIT_KEYS)
        .orderBy("row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered_lines = lines.join(staged(split_offsets), _SPLIT_KEYS).withColumns(
        {
            "line_no": F.col("lines_before") + F.row_number().over(running_window),
            "inside": (F.col("odd_before") + F.sum("odd").over(running_window)) % 2,
        }
    )
    first_line = F.max(F.expr("IF(inside = odd, line_no, NULL)")).over(running_window)
    fragment_groups = numbered_lines.withColumn("first_line", first_line).groupBy(
        *_SPLIT_KEYS, "first_line"
    )
    return fragment_groups.agg(
        F.min("line_no").alias("line_no"),
        F.expr(_CONCAT_LINES_SQL),
        F.expr("max_by(inside, line_no) = 0 AS closes"),
        F.expr("any(split = 0 AND line_no = lines_before + 1) AS is_header"),
    )


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read records as `(line_no, is_header, text)`. Line numbers continue across files in path order."""
    fragments = staged(_build_record_fragments(_read_split_lines(spark, paths)))
    is_complete = F.expr("first_line IS NOT NULL AND closes")
    # A split has at most two incomplete fragments, one at each boundary.
    record_start_line = F.max("first_line").over(
        Window.partitionBy("file").orderBy("line_no")
    )
    incomplete_fragments = fragments.where(~is_complete).withColumn(
        "first_line", record_start_line
    )
    reassembled = incomplete_fragments.groupBy("first_line").agg(
        F.expr("any(is_header)"), F.expr(_CONCAT_LINES_SQL)
    )
    records = (
        fragments.where(is_complete)
        .select("first_line", "is_header", "text")
        .union(reassembled)
    )
    strip_cr_sql = (
        "IF(endswith(text, '\\r'), left(text, length(text) - 1), text) AS text"
    )
    return records.selectExpr("first_line AS line_no", "is_header", strip_cr_sql).where(
        "text != ''"
    )
