"""Numeric column expressions that use exact arithmetic where floating-point error could misclassify a row."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BAR_CHARACTER = "■"
BAR_WIDTH = 30


def clip(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp a value to the given bounds. Unlike plain `least` and `greatest`, this preserves nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, truncating toward zero. Return null if the divisor is 0."""
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def rounded_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative integers, rounding half to even. Return null if the divisor is 0."""
    quotient = integer_divide(dividend, divisor)
    twice_remainder = 2 * (dividend - quotient * divisor)
    return quotient + to_flag(twice_remainder + quotient % 2 > divisor)


def equal_width_bucket(
    value: Column, low: Column, high: Column, num_buckets: Column | int
) -> Column:
    """Return the 1-based equal-width bucket of an integer. `high` itself falls in bucket `num_buckets + 1`.

    A zero-width range puts all values in bucket 1, and a null value gives a null bucket.
    """
    bucket_index = integer_divide((value - low) * num_buckets, high - low)
    return F.when(value.isNotNull(), F.coalesce(bucket_index, F.lit(0)) + 1).cast("int")


def text_bar(value: Column, max_value: Column, width: int = BAR_WIDTH) -> Column:
    """Render a text bar scaled to `width` characters at `max_value`. The bar is empty if `max_value` is 0."""
    length = F.coalesce(rounded_ratio(value * width, max_value), F.lit(0))
    return F.repeat(F.lit(BAR_CHARACTER), length.cast("int"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for a group with no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def array_literal(values: Sequence, element_type: str = "double") -> Column:
    """Build an array literal from a single JSON string, avoiding the per-element JVM calls that `lit` makes."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array's non-null elements, summed in array order, or null if there are none."""
    non_null_values = F.array_compact(values)
    total = F.aggregate(non_null_values, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.array_size(non_null_values))


def array_stddev(values: Column | str) -> Column:
    """Return the population standard deviation of an array's non-null elements."""
    return F.sqrt(
        array_mean(F.transform(values, lambda value: (value - array_mean(values)) ** 2))
    )
