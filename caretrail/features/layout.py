"""Fitted column layout for converting feature rows to sparse vectors."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.concurrency import run_concurrently
from caretrail.functions.indicators import CODE_PREFIXES, LIST_PREFIXES, row_indicators
from caretrail.functions.numbers import array_literal
from caretrail.operators.joins import collect_if_small
from caretrail.operators.profiling import get_numeric_columns, get_string_columns

# The layout is shipped to every task, so its size is capped. Use `encode_multi_hot` above this limit.
MAX_LAYOUT_ENTRIES = 1_000_000

_ENCODER_CLASS = "org.apache.spark.ml.feature.CountVectorizerModel"


def _get_list_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in LIST_PREFIXES]


def _collect_entries(entries_df: DataFrame) -> list[dict]:
    collected = collect_if_small(entries_df, MAX_LAYOUT_ENTRIES)
    if collected is None:
        raise ValueError(
            "too many columns for one layout; use an allow-list, or encode with multi_hot"
        )
    return collected.to_pylist()


def _fit_indicators(
    df: DataFrame, list_cols: list[str], min_rows: int, order_agg: Column
) -> list[str]:
    """Return indicator names for list elements found in at least `min_rows` rows, sorted by `order_agg`, then name."""
    if not list_cols:
        return []
    exploded_df = df.select("*", F.posexplode(F.array(*list_cols))).withColumn(
        "member", F.explode("col")
    )
    counts_df = exploded_df.groupBy("pos", "member").agg(
        order_agg.alias("first"), F.count("*").alias("rows")
    )
    entries = _collect_entries(counts_df.where(f"rows >= {min_rows}").drop("rows"))
    keyed_names = [
        (entry["first"], f"{LIST_PREFIXES[list_cols[entry['pos']]]}{entry['member']}")
        for entry in entries
    ]
    return [name for _, name in sorted(keyed_names)]


def _fit_categories(
    df: DataFrame, string_cols: list[str], order_agg: Column
) -> dict[str, list[str]]:
    """Return the distinct non-null values of each string column, sorted by `order_agg`, then value."""
    if not string_cols:
        return {}
    values_df = df.select("*", F.posexplode(F.array(*string_cols))).where(
        "col IS NOT NULL"
    )
    entries = _collect_entries(
        values_df.groupBy("pos", "col").agg(order_agg.alias("first"))
    )
    entries.sort(key=lambda entry: (entry["first"], entry["col"]))
    return {
        name: [entry["col"] for entry in entries if entry["pos"] == index]
        for index, name in enumerate(string_cols)
    }


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: numeric columns, ordinal-encoded string columns and 0/1 indicators, in that order.

    The layout is fitted once and saved with the model. At scoring time, null or absent numeric values are
    imputed with `missing`, unseen categories get the last fitted code plus one, and unseen indicators are dropped.
    """

    numeric: list[str]
    categories: dict[str, list[str]]
    indicators: list[str]
    missing: float = 0.0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        exclude: Sequence[str] = (),
        min_rows: int = 1,
        first_by: str | None = None,
    ) -> Self:
        """Fit a layout on the numeric, string and list columns of a materialized `df`, except those in `exclude`.

        A list element gets an indicator if it occurs in at least `min_rows` rows. Indicators and categories
        are sorted alphabetically or, if `first_by` is set, by first appearance along that column, so that
        values appearing later don't shift existing indices.
        """
        predictors_df = df.drop(*exclude)
        order_agg = F.min(first_by or F.lit(0))
        categories, indicators = run_concurrently(
            df.sparkSession,
            lambda: _fit_categories(df, get_string_columns(predictors_df), order_agg),
            lambda: _fit_indicators(
                df, _get_list_columns(predictors_df), min_rows, order_agg
            ),
        )
        return cls(get_numeric_columns(predictors_df), categories, indicators)

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.categories, *self.indicators]

    @property
    def scalar_count(self) -> int:
        return len(self.numeric) + len(self.categories)

    @cached_property
    def _encoder(self) -> CountVectorizerModel:
        """Build the encoder like `from_vocabulary`, but without sending thousands of names to the JVM one at a time."""
        java_vocabulary = (
            SparkSession.active()
            ._jvm.java.util.regex.Pattern.compile(",")
            .split(",".join(self.indicators))
        )
        encoder = CountVectorizerModel._create_from_java_class(
            _ENCODER_CLASS, java_vocabulary
        )
        return encoder.setInputCol("_names").setOutputCol("_indicators").setBinary(True)

    def _with_indicator_vector(self, df: DataFrame) -> DataFrame:
        with_names_df = df.withColumn("_names", row_indicators(_get_list_columns(df)))
        return self._encoder.transform(with_names_df).drop("_names")

    def with_indicator_indices(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col`, the sorted indices into `indicators` of each row's active indicators."""
        if not self.indicators:
            return df.withColumn(output_col, F.array().cast("array<int>"))
        indices = F.unwrap_udt("_indicators")["indices"]
        return (
            self._with_indicator_vector(df)
            .withColumn(output_col, indices)
            .drop("_indicators")
        )

    def scalar_values(self, df: DataFrame) -> list[Column]:
        """Return expressions for the numeric and encoded categorical features, in layout order."""
        available_cols = set(df.columns)
        fill_value = f"{float(self.missing)}D"
        numeric_exprs = [
            f"double({name})" if name in available_cols else "NULL"
            for name in self.numeric
        ]
        values = [
            F.expr(f"nanvl(nvl({expr}, {fill_value}), {fill_value})")
            for expr in numeric_exprs
        ]
        for name, categories in self.categories.items():
            category = (
                F.col(name) if name in available_cols else F.lit(None).cast("string")
            )
            position = F.array_position(array_literal(categories, "string"), category)
            values.append(F.when(position > 0, position - 1).otherwise(len(categories)))
        return values

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add `features`, a sparse vector with one value per entry of `names`. Supports streaming DataFrames."""
        scalar_cols = {
            f"_{name}": value for name, value in zip(self.names, self.scalar_values(df))
        }
        input_cols = list(scalar_cols)
        df = df.withColumns(scalar_cols)
        if self.indicators:
            df = self._with_indicator_vector(df)
            input_cols.append("_indicators")
        return (
            VectorAssembler(inputCols=input_cols, outputCol="features")
            .transform(df)
            .drop(*input_cols)
        )

    def narrow(self, vectors_df: DataFrame, target_layout: Self) -> DataFrame:
        """Slice `features` to a layout with a subset of the indicators, which is cheaper than re-encoding."""
        index_by_name = {name: index for index, name in enumerate(self.names)}
        slicer = VectorSlicer(
            inputCol="features",
            outputCol="_part",
            indices=[index_by_name[name] for name in target_layout.names],
        )
        return (
            slicer.transform(vectors_df)
            .withColumn("features", F.col("_part"))
            .drop("_part")
        )

    def codes_held(self) -> Column:
        """Return the names of the code indicators that are active in `features`, in layout order."""
        code_names = array_literal(
            [name if name.startswith(CODE_PREFIXES) else None for name in self.names],
            "string",
        )
        vector = F.unwrap_udt("features")

        def get_code_name(value: Column, position: Column) -> Column:
            # Dense vectors have no indices array, so fall back to the value's position.
            return F.when(
                value != 0,
                code_names[F.coalesce(vector["indices"][position], position)],
            )

        return F.array_compact(F.transform(vector["values"], get_code_name))

    def align(self, df: DataFrame) -> DataFrame:
        """Add `features` as an array ordered by feature name, and `dropped_features`, the count of unseen indicators."""
        names = self.names
        sorted_indices = sorted(range(len(names)), key=names.__getitem__)
        vectors_df = self.vectorize(self.with_indicator_indices(df, "_known"))
        reordered_df = VectorSlicer(
            inputCol="features", outputCol="_sorted", indices=sorted_indices
        ).transform(vectors_df)
        dropped_count = F.array_size(
            row_indicators(_get_list_columns(df))
        ) - F.array_size("_known")
        output_cols = {
            "features": vector_to_array(F.col("_sorted")),
            "dropped_features": dropped_count,
        }
        return reordered_df.withColumns(output_cols).drop("_sorted", "_known")
