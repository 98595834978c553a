"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

type Tables = Mapping[str, DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has fewer input files than there are cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which avoids starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def fill_missing_rows(
    report_df: DataFrame,
    expected_df: DataFrame,
    count_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Left join the report onto `expected_df` and fill nulls in `count_cols` (default: all metric columns) with 0."""
    join_keys = [name for name in expected_df.columns if name in report_df.columns]
    metric_cols = [name for name in report_df.columns if name not in join_keys]
    filled_df = expected_df.join(report_df, join_keys, "left").fillna(
        0, list(count_cols or metric_cols)
    )
    return filled_df.selectExpr(*map(quoted, [*expected_df.columns, *metric_cols]))


def union_reports(
    reports: Mapping[str, DataFrame], name: str = "table_name"
) -> DataFrame:
    """Union reports with the same schema, prepending each report's key as the column `name`."""
    return union_all(
        report_df.selectExpr(f"{quote_sql_string(key)} AS {name}", "*")
        for key, report_df in reports.items()
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
