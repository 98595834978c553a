"""Exact running totals and row numbers that avoid moving an entire table or group into one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.frames import union_all
from caretrail.sources.workspace import staged


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_cols: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals within each `by` group, ordered by `order_by`.

    `sum_cols` maps each output column to the non-null input column to sum. Each output column `x`
    also gets an `x_total` column with the group total.

    The data is range-partitioned and materialized once, keeping partition boundaries stable across retries.
    Each partition then gets an offset row with the sums of the preceding partitions, and is windowed separately.
    """
    partitioned_df = staged(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = ["_slice", *by]

    # These windows process only one row per range partition and group.
    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*[F.sum(input_col).alias(input_col) for input_col in sum_cols.values()])
        .select(
            *partition_keys,
            F.lit(True).alias("_opening"),
            *[
                F.sum(input_col).over(full_window).alias(f"{name}_total")
                for name, input_col in sum_cols.items()
            ],
            *[
                F.sum(input_col).over(preceding_window).alias(input_col)
                for input_col in sum_cols.values()
            ],
        )
    )

    partition_window = Window.partitionBy(*partition_keys).orderBy(
        F.desc_nulls_last("_opening"), *order_by
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.sum(input_col).over(running_window)
        for name, input_col in sum_cols.items()
    }
    group_totals = {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in sum_cols
    }
    # Use one task per range partition (each was written as one file). Hash partitioning would give some tasks several.
    combined_df = union_all([partitioned_df, offsets_df]).repartitionById(
        max(len(partitioned_df.inputFiles()), 1), "_slice"
    )
    return (
        combined_df.withColumns(running_totals | group_totals)
        .where("_opening IS NULL")
        .drop("_slice", "_opening")
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each `by` group, and the group size as `<output_col>_total`."""
    return with_running_totals(
        df.withColumn("_one", F.lit(1)), order_by, {output_col: "_one"}, by
    ).drop("_one")


def with_position(
    report_df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Prepend a `position` row number. Use only for reports whose size does not grow with the input data."""
    position = (
        F.row_number()
        .over(Window.partitionBy(*by).orderBy(*order_by))
        .alias("position")
    )
    return report_df.select(
        *by, position, *[name for name in report_df.columns if name not in by]
    )


def get_top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows by `order_by`, with their `position`. Each task emits only its local top `n`."""
    return with_position(df.orderBy(*order_by).limit(n), order_by)
