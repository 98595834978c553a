"""Cleaning rules for null keys, duplicate keys, missing end dates and missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.frames import Tables, quoted
from caretrail.schema import LOAD_SEQ, STRING, Table


def _select_row_per_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    sort_key = (
        quoted(order_by[0])
        if len(order_by) == 1
        else f"struct({', '.join(map(quoted, order_by))})"
    )
    value_dtypes = {
        quoted(name): data_type for name, data_type in df.dtypes if name not in keys
    }
    grouped = df.groupBy(*keys)
    if STRING not in value_dtypes.values():
        return grouped.agg(
            *[
                F.expr(f"{agg_func}({name}, {sort_key}) AS {name}")
                for name in value_dtypes
            ],
            *aggs,
        )
    # String columns force a sort-based aggregate, where aggregating the row as a single struct is twice as fast.
    struct_df = grouped.agg(
        F.expr(f"{agg_func}(struct({', '.join(value_dtypes)}), {sort_key}) AS _row"),
        *aggs,
    )
    return struct_df.selectExpr(
        *["_row.*" if name == "_row" else quoted(name) for name in struct_df.columns]
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the first row per key, ordered by `order_by`, plus any `aggs` computed over all rows of that key.

    Uses an aggregation instead of a window function, so duplicates are combined before the shuffle
    however skewed a key is, and streaming DataFrames are supported.
    """
    return _select_row_per_key("min_by", df, keys, order_by, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Like `first_per_key`, but return the last row per key."""
    return _select_row_per_key("max_by", df, keys, order_by, aggs)


def clean_table(
    df: DataFrame, table: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null key and, if `table.deduplicated` is set, keep the first row per key in load order.

    Only `columns` (default: all table columns) are read, shuffled and returned.
    """
    columns = columns or table.columns
    valid_df = df.where(f"{table.key} IS NOT NULL")
    if table.deduplicated:
        projected_df = valid_df.selectExpr(
            *dict.fromkeys([table.key, LOAD_SEQ, *columns])
        )
        valid_df = first_per_key(projected_df, [table.key], [LOAD_SEQ])
    return valid_df.selectExpr(*columns)


def get_clean_table(tables: Tables, table: Table, *columns: str) -> DataFrame:
    """Look up `table` in `tables` and apply `clean_table`."""
    return clean_table(tables[table.name], table, columns)


def fill_end_date(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Fill null end dates with the start date."""
    return df.withColumn(end_col, F.coalesce(end_col, start_col))


def fill_missing(
    df: DataFrame, numeric_fill: int = 0, string_fills: Mapping[str, str] | None = None
) -> DataFrame:
    """Fill nulls with `numeric_fill` in all numeric columns, and with the per-column values in `string_fills`.

    A sentinel such as -999 distinguishes "never happened" from "happened today" in recency columns.
    """
    filled_df = df.fillna(numeric_fill)
    return filled_df.fillna(dict(string_fills)) if string_fills else filled_df


def cast_day_counts(df: DataFrame, fill_value: float = 0) -> DataFrame:
    """Cast `old` and all `days*` columns to integers, replacing nulls with `fill_value`."""
    day_cols = [name for name in df.columns if name == "old" or name.startswith("days")]
    return df.withColumns(
        {
            name: F.coalesce(F.col(name).cast("double"), F.lit(fill_value)).cast("int")
            for name in day_cols
        }
    )
