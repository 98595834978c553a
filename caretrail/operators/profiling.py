"""Column profiling. Columns are unpivoted into `(column, value)` rows so they share one scan and shuffle."""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from caretrail.frames import (
    fill_missing_rows,
    create_local_df,
    quoted,
    quote_sql_string,
)
from caretrail.functions.numbers import sum_or_zero
from caretrail.operators.ordering import with_running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}

# Sketch sizes: a standard error of 1.2% on distinct counts, and a rank error of at most 0.1%.
_SKETCH_LOG_SIZE = 13
_QUANTILE_ACCURACY = 1000


def get_numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    fields = [field for field in df.schema if isinstance(field.dataType, NumericType)]
    return [field.name for field in fields if field.name not in exclude]


def get_string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def aggregate_per_column(df: DataFrame, aggs_by_column: Mapping[str, str]) -> DataFrame:
    """Evaluate each column's aliased SQL aggregates in a single scan, returning one row per column."""
    entries = [
        f"struct({quote_sql_string(name)} AS column_name, {aggs})"
        for name, aggs in aggs_by_column.items()
    ]
    return df.selectExpr(f"array({', '.join(entries)}) AS entries").selectExpr(
        "inline(entries)"
    )


def _unpivot(df: DataFrame, entries: Sequence[str], aliases: str) -> DataFrame:
    """Return one row per input row and entry, with the entry's index as `entry_no` and its SQL values as `aliases`."""
    stack_args = ", ".join(f"{index}, {entry}" for index, entry in enumerate(entries))
    return df.selectExpr(
        f"stack({len(entries)}, {stack_args}) AS (entry_no, {aliases})"
    )


def _with_column_names(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    names_df = create_local_df(
        stats_df.sparkSession,
        list(enumerate(columns)),
        "entry_no int, column_name string",
    )
    count_cols = ["null_rows", "filled_rows", "distinct_values", "top_rows"]
    return fill_missing_rows(stats_df, names_df, count_cols).drop("entry_no")


def _frequency_aggs() -> list[Column]:
    """Return frequency aggregates over `(value, count)` rows. Ties for the mode go to the smallest value."""
    non_null_count = F.when(F.col("value").isNotNull(), F.col("count"))
    mode = F.min(F.when(F.col("value").isNotNull(), F.struct(-F.col("count"), "value")))
    return [
        (F.sum("count") - sum_or_zero(non_null_count)).alias("null_rows"),
        sum_or_zero(non_null_count).alias("filled_rows"),
        F.count("value").alias("distinct_values"),
        mode["value"].alias("top_value"),
        F.max(non_null_count).alias("top_rows"),
    ]


def describe_string_columns(df: DataFrame) -> DataFrame:
    """Return the null, non-null and exact distinct counts and the mode of each string column."""
    columns = get_string_columns(df)
    counts_df = (
        _unpivot(df, [quoted(name) for name in columns], "value")
        .groupBy("entry_no", "value")
        .count()
    )
    return _with_column_names(
        counts_df.groupBy("entry_no").agg(*_frequency_aggs()), columns
    )


def _quantile_agg(probability: float) -> Column:
    """Return a quantile aggregate over cumulative value counts, interpolated linearly at `probability * (n - 1)`."""
    rank = (F.col("seen_total") - 1) * probability
    lower = F.min(F.when(F.col("seen") > F.floor(rank), F.col("value")))
    upper = F.min(F.when(F.col("seen") > F.ceil(rank), F.col("value")))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the counts, mode, mean, sample standard deviation, range and exact quartiles of each numeric column.

    Spark's exact `percentile` collects all of a column's values in one task. To stay distributed, the
    quartiles are computed from running totals of the value counts instead.
    """
    entries = [
        f"double({quoted(name)}), "
        + (
            f"bigint({quoted(name)})"
            if isinstance(df.schema[name].dataType, IntegralType)
            else "0L"
        )
        for name in columns
    ]
    # `digits` distinguishes integers above 2^53 that round to the same double.
    counts_df = (
        _unpivot(df, entries, "value, digits")
        .groupBy("entry_no", "value", "digits")
        .count()
    )
    weighted_df = counts_df.selectExpr(
        "*", "nvl2(value, count, 0) AS weight", "nvl(value * count, 0) AS mass"
    )
    cumulative_df = with_running_totals(
        weighted_df,
        ["value", "digits"],
        {"seen": "weight", "sum": "mass"},
        by=["entry_no"],
    )

    mean = F.try_divide("sum_total", "seen_total")
    sum_of_squares = F.sum(F.col("weight") * (F.col("value") - mean) ** 2)
    stats_df = cumulative_df.groupBy("entry_no").agg(
        *_frequency_aggs(),
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum("weight") - 1)).alias("std"),
        F.min("value").alias("minimum"),
        *[
            _quantile_agg(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max("value").alias("maximum"),
    )
    return _with_column_names(stats_df, columns)


def find_constant_columns(df: DataFrame) -> DataFrame:
    """Report whether each column is constant, treating null as a value. Avoids a distinct count."""
    # Compare strings to an arbitrary value from their column, since `min` on strings would disable codegen.
    if string_cols := get_string_columns(df):
        reference_row = df.select(F.struct(*string_cols)).limit(1).scalar()
        df = df.withColumns(
            {
                name: F.col(name) == F.nvl(reference_row[name], F.lit(""))
                for name in string_cols
            }
        )

    def build_aggs_sql(column: str) -> str:
        all_null = f"count(*) > 0 AND count({column}) = 0"
        single_value = f"count(*) > 0 AND count({column}) = count(*) AND min({column}) = max({column})"
        return (
            f"({all_null}) OR ({single_value}) AS is_constant, {all_null} AS all_null"
        )

    return aggregate_per_column(
        df, {name: build_aggs_sql(quoted(name)) for name in df.columns}
    )


def _encode_value_sql(field: StructField) -> str:
    """Return SQL that encodes a value as a `(bigint, string)` pair, so columns of different types can be stacked."""
    column = quoted(field.name)
    if isinstance(field.dataType, IntegralType):
        return f"bigint({column}), string(NULL)"
    if isinstance(field.dataType, DateType):
        return f"bigint(unix_date({column})), string(NULL)"
    return f"bigint(NULL), string({column})"


def _count_distinct(
    df: DataFrame, column_groups: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], int]:
    """Return the exact distinct count, including nulls, of each column group. Groups must have the same length."""
    if not column_groups:
        return {}
    entries = [
        ", ".join(_encode_value_sql(df.schema[name]) for name in group)
        for group in column_groups
    ]
    aliases = ", ".join(
        f"number_{index}, text_{index}" for index in range(len(column_groups[0]))
    )
    counts = dict(
        _unpivot(df, entries, aliases).distinct().groupBy("entry_no").count().collect()
    )
    return {group: counts.get(index, 0) for index, group in enumerate(column_groups)}


def find_redundant_columns(df: DataFrame) -> DataFrame:
    """Return each column's distinct count and `same_as`, the first earlier column it maps to one-to-one.

    Two columns map one-to-one if their distinct pair count equals the distinct count of each. Pairs are
    therefore counted only for columns of equal cardinality, skipping constant columns, which always match.
    """
    columns = df.columns
    cardinalities = {
        name: count
        for (name,), count in _count_distinct(df, [(name,) for name in columns]).items()
    }
    candidates = [
        pair
        for pair in combinations(columns, 2)
        if cardinalities[pair[0]] == cardinalities[pair[1]]
    ]
    pair_cardinalities = _count_distinct(
        df, [pair for pair in candidates if cardinalities[pair[0]] > 1]
    )
    same_as = {}
    for earlier, later in candidates:
        if (
            pair_cardinalities.get((earlier, later), cardinalities[later])
            == cardinalities[later]
        ):
            same_as.setdefault(later, earlier)
    report_rows = [(name, cardinalities[name], same_as.get(name)) for name in columns]
    schema = "column_name string, distinct_values bigint, same_as string"
    return create_local_df(df.sparkSession, report_rows, schema)


class ColumnRange(NamedTuple):
    column_name: str
    minimum: float
    maximum: float
    narrow_type: str


def _get_narrowest_type(
    low, high, is_integral: bool, fits_float: bool, fits_double: bool, current_type: str
) -> str:
    if is_integral and (low, high) == (0, 1):
        return "boolean"
    for name, bits in INTEGER_BITS.items():
        if is_integral and -(1 << bits - 1) <= low and high < 1 << bits - 1:
            return name
    return "float" if fits_float else "double" if fits_double else current_type


def find_narrow_types(df: DataFrame) -> list[ColumnRange]:
    """Find the narrowest type each numeric column can be cast to losslessly. Empty or all-null columns are skipped."""
    dtypes = dict(df.dtypes)

    def build_aggs_sql(name: str) -> str:
        column = quoted(name)
        return f"""struct(min({column}), max({column}), every({column} % 1 = 0),
                          every(try_cast(double(float({column})) AS {dtypes[name]}) <=> {column}),
                          every(try_cast(double({column}) AS {dtypes[name]}) <=> {column})) AS {column}"""

    profile = (
        df.selectExpr(*map(build_aggs_sql, get_numeric_columns(df))).first().asDict()
    )
    return [
        ColumnRange(
            name,
            float(low),
            float(high),
            _get_narrowest_type(low, high, *type_flags, dtypes[name]),
        )
        for name, (low, high, *type_flags) in profile.items()
        if low is not None
    ]


def with_narrow_types(df: DataFrame, ranges: Sequence[ColumnRange]) -> DataFrame:
    return df.withColumns(
        {name: F.col(name).cast(narrow_type) for name, *_, narrow_type in ranges}
    )


def approx_distinct(column: str) -> Column:
    """Return an aggregate that estimates a column's distinct count with fixed-size, mergeable HyperLogLog sketches."""
    return F.least(
        F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_LOG_SIZE)),
        F.count(column),
    )


def approx_quartiles(column: str) -> list[Column]:
    """Return `p25`, `p50` and `p75` aggregates from one mergeable sketch. Each is an actual value in the column."""
    quartiles = F.percentile_approx(
        column, list(QUARTILES.values()), _QUANTILE_ACCURACY
    )
    return [quartiles[index].alias(name) for index, name in enumerate(QUARTILES)]
