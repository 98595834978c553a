"""Equal-width histograms. Rows are pre-aggregated by value, so only distinct values are bucketed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretrail.frames import quoted, quote_sql_string
from caretrail.functions.numbers import equal_width_bucket, text_bar
from caretrail.sources.workspace import staged


def build_bar_histogram(
    df: DataFrame, value_col: str, weight_col: str | None = None, num_buckets: int = 9
) -> DataFrame:
    """Return `(bucket, low, high, freq, bar)` for a column of bounded cardinality, such as days or years.

    The maximum value goes in its own bucket, `num_buckets + 1`, and nulls go in a null bucket. `low` and
    `high` are a bucket's observed minimum and maximum; `freq` is its row count, or the sum of `weight_col`.
    """
    global_window = Window.partitionBy()
    value_counts_df = df.groupBy(value_col).agg(
        (F.sum(weight_col) if weight_col else F.count("*")).alias("freq")
    )
    value = F.col(value_col).cast("bigint")
    bucket = equal_width_bucket(
        value,
        F.min(value).over(global_window),
        F.max(value).over(global_window),
        num_buckets,
    )
    return (
        value_counts_df.withColumn("bucket", bucket)
        .groupBy("bucket")
        .agg(
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
            F.sum("freq").alias("freq"),
        )
        .withColumn("bar", text_bar(F.col("freq"), F.max("freq").over(global_window)))
    )


def _truncate_sql(name: str) -> str:
    """Return SQL that truncates a numeric column to a whole decimal and replaces nulls with 0."""
    return f"CAST(coalesce({quoted(name)} - {quoted(name)} % 1, 0) AS decimal(30,0))"


def build_value_histograms(
    df: DataFrame, bins_by_column: Mapping[str, int]
) -> DataFrame:
    """Return `(column_name, bin, low_edge, high_edge, row_count)` for each given column, including empty bins.

    Nulls are treated as 0 and values are truncated, so bins are assigned with exact integer arithmetic.
    The last bin includes its upper edge. A constant column gets a range of width 1 centered on its value.
    """
    entries = ", ".join(
        f"{quote_sql_string(name)}, {num_bins}, {_truncate_sql(name)}"
        for name, num_bins in bins_by_column.items()
    )
    values_df = df.selectExpr(
        f"stack({len(bins_by_column)}, {entries}) AS (column_name, bins, value)"
    )
    value_counts_df = staged(values_df.groupBy("column_name", "bins", "value").count())
    min_max_aggs = F.min("value").alias("low"), F.max("value").alias("high")
    ranges_df = value_counts_df.groupBy("column_name", "bins").agg(*min_max_aggs)

    low = F.col("low")
    high = F.col("high")
    num_bins = F.col("bins")
    bin_number = F.col("bin")
    is_constant = low == high
    assigned_bin = F.when(is_constant, F.floor(num_bins / 2).cast("int") + 1).otherwise(
        F.least(equal_width_bucket(F.col("value"), low, high, num_bins), num_bins)
    )
    bin_counts_df = (
        value_counts_df.join(ranges_df, ["column_name", "bins"])
        .groupBy("column_name", assigned_bin.alias("bin"))
        .agg(F.sum("count").alias("row_count"))
    )

    range_start = low.cast("double") - F.when(is_constant, 0.5).otherwise(0.0)
    range_width = F.when(is_constant, 1.0).otherwise((high - low).cast("double"))
    all_bins_df = ranges_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), num_bins))
    ).select(
        "column_name",
        "bin",
        (range_start + (bin_number - 1) * range_width / num_bins).alias("low_edge"),
        (range_start + bin_number * range_width / num_bins).alias("high_edge"),
    )
    return all_bins_df.join(bin_counts_df, ["column_name", "bin"], "left").fillna(
        0, "row_count"
    )
