"""Feature encoders that keep their fitted state in DataFrames, so they scale to any cardinality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.features.layout import FeatureLayout
from caretrail.functions.indicators import row_indicators
from caretrail.operators.joins import BROADCAST_MAX_ROWS, collect_if_small, skew_join
from caretrail.operators.ordering import with_row_number
from caretrail.schema import STRING


def fit_vocabulary(df: DataFrame) -> DataFrame:
    """Build an `(index, feature)` vocabulary of the list columns' indicators, indexed from 0 in name order."""
    names_df = df.select(F.explode(row_indicators()).alias("feature")).distinct()
    return with_row_number(names_df, ["feature"]).selectExpr(
        "int(position - 1) AS index", "feature"
    )


def encode_multi_hot(
    df: DataFrame, keys: Sequence[str], vocabulary_df: DataFrame
) -> DataFrame:
    """Multi-hot encode the list columns, returning `keys` and a sparse vector as `vector_size` and `indices`.

    Out-of-vocabulary codes and types are dropped. A small vocabulary is broadcast to avoid shuffling
    `df`; a larger one is joined.
    """
    if (
        local_vocabulary := collect_if_small(vocabulary_df, BROADCAST_MAX_ROWS)
    ) is not None:
        layout = FeatureLayout(
            [], {}, local_vocabulary.sort_by("index")["feature"].to_pylist()
        )
        vector_size = F.lit(local_vocabulary.num_rows).alias("vector_size")
        return layout.with_indicator_indices(df, "indices").select(
            *keys, vector_size, "indices"
        )
    exploded_df = df.select(*keys, F.explode_outer(row_indicators()).alias("feature"))
    vector_size = F.lit(vocabulary_df.count()).alias("vector_size")
    indices = F.sort_array(F.collect_list("index")).alias("indices")
    return (
        skew_join(exploded_df, vocabulary_df, "feature")
        .groupBy(*keys)
        .agg(vector_size, indices)
    )


def fit_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign 0-based ordinal codes to each column's distinct values, as `(column_name, number, text, code)`.

    Integer values are stored in `number` and sorted numerically; string values are stored in `text`.
    """
    dtypes = dict(df.dtypes)

    def build_stack_args(name: str) -> str:
        number, text = ("NULL", name) if dtypes[name] == STRING else (name, "NULL")
        return f"'{name}', bigint({number}), string({text})"

    stack_expr = f"stack({len(columns)}, {', '.join(map(build_stack_args, columns))}) AS (column_name, number, text)"
    distinct_df = (
        df.selectExpr(stack_expr)
        .dropna(how="all", subset=["number", "text"])
        .distinct()
    )
    ranked_df = with_row_number(distinct_df, ["number", "text"], by=["column_name"])
    return ranked_df.selectExpr(
        "column_name", "number", "text", "int(position - 1) AS code"
    )


def apply_category_codes(
    df: DataFrame, codes_df: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Encode each input column into the column named in `output_cols`. With k fitted codes, unseen values get k."""
    cardinalities = dict(codes_df.groupBy("column_name").count().collect())
    dtypes = dict(df.dtypes)
    for input_col, output_col in output_cols.items():
        value_expr = (
            "text"
            if dtypes[input_col] == STRING
            else f"try_cast(number AS {dtypes[input_col]})"
        )
        column_codes_df = codes_df.where(F.col("column_name") == input_col)
        lookup_df = column_codes_df.selectExpr(
            f"{value_expr} AS {input_col}", f"code AS {output_col}"
        )
        df = skew_join(df, lookup_df, input_col).fillna(
            cardinalities.get(input_col, 0), output_col
        )
    return df
