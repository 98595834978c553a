"""Tests for column expressions against plain Python results. All malformed lines and values are synthetic."""

import csv
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from caretrail.functions import indicators
from caretrail.functions.dates import WindowGrid, exact_age, outcome_label
from caretrail.functions.numbers import (
    array_stddev,
    array_mean,
    clip,
    rounded_ratio,
    text_bar,
)
from caretrail.functions.parsing import (
    quote_csv_field,
    parse_or_fail,
    parse_value,
    split_record,
)
from caretrail.schema import BIGINT, DATE, DECIMAL, INT, TIMESTAMP


@pytest.fixture
def evaluate(frame):
    """Return a function that evaluates an expression on the given values of column `x`, preserving order."""

    def evaluate_expression(expression, data_type, values):
        df = frame(f"x {data_type}", [(value,) for value in values])
        return df.select(expression).toArrow()[0].to_pylist()

    return evaluate_expression


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            BIGINT,
            {"17.0": 17, "2.5": 2, "7.5": 8, "-0.5": 0, "2.5" + "0" * 60 + "1": 3},
        ),
        (
            BIGINT,
            {
                "9007199254740993.0": 2**53 + 1,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
            },
        ),
        (
            INT,
            dict.fromkeys(
                ["nan", " 7", "+7", "7.", ".5", "1e3", "7\n", "2147483647.5"]
            ),
        ),
        (
            DECIMAL,
            {
                "0.00000000015": Decimal("2e-10"),
                "0.00000000025": Decimal("2e-10"),
                "9" * 19: None,
            },
        ),
        (
            DATE,
            {
                "2020-02-29": date(2020, 2, 29),
                "2021-02-29": None,
                "2020-5-6": None,
                "0000-01-01": None,
            },
        ),
        (
            TIMESTAMP,
            {
                "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
                "2020-01-01 24:00:00": None,
            },
        ),
    ],
)
def test_values_are_parsed_strictly(evaluate, data_type, cases):
    assert evaluate(parse_value("x", data_type), "string", cases) == list(
        cases.values()
    )


def test_parse_or_fail_reports_invalid_value(evaluate):
    assert evaluate(parse_or_fail("x", INT), "string", ["4.0", None]) == [4, None]
    with pytest.raises(PySparkException, match="x: not a valid int: four"):
        evaluate(parse_or_fail("x", INT), "string", ["four"])


def test_split_record_splits_only_well_formed_records(evaluate):
    long_field = '"' + 'ab""' * 50_000 + '"'
    cases = {
        'a,"b,""c""",': ["a", '"b,""c"""', ""],
        "back\\,slash": ["back\\", "slash"],
        f"{long_field},z": [long_field, "z"],
        **dict.fromkeys(['a"b', '"a"b', '"open', ' "a"']),
    }
    assert evaluate(split_record(F.col("x")), "string", cases) == list(cases.values())


def test_quoted_csv_fields_round_trip(evaluate):
    values = ["plain", " padded ", 'say "x", y', "two\nlines", ""]
    assert (
        next(
            csv.reader(
                [",".join(evaluate(quote_csv_field(F.col("x")), "string", values))]
            )
        )
        == values
    )


def test_ratios_round_half_to_even(frame):
    pairs = list(product([*range(12), 2**61 + 1], range(5)))
    ratios = (
        frame("a bigint, b bigint", pairs)
        .select(rounded_ratio(F.col("a"), F.col("b")))
        .collect()
    )
    assert [ratio for (ratio,) in ratios] == [
        round(Fraction(a, b)) if b else None for a, b in pairs
    ]


def test_clip_preserves_nulls(evaluate):
    assert evaluate(clip(F.col("x"), 0.0, 1.0), "double", [-1.0, 0.5, 2.0, None]) == [
        0.0,
        0.5,
        1.0,
        None,
    ]
    assert evaluate(clip(F.col("x"), high=1000), "int", [-5, 2000]) == [-5, 1000]


def test_text_bar_scales_to_max_value(evaluate):
    bars = evaluate(text_bar(F.col("x"), F.lit(60)), "int", [0, 1, 3, 60])
    assert bars == ["", "", "■" * 2, "■" * 30]


def test_array_statistics_skip_nulls(evaluate):
    arrays = [[1.0, None, 3.0], [None]]
    assert evaluate(array_mean("x"), "array<double>", arrays) == [2.0, None]
    assert evaluate(array_stddev("x"), "array<double>", arrays) == [1.0, None]


def test_dates_before_origin_have_negative_window_ids(evaluate):
    grid = WindowGrid(date(2010, 1, 1))
    dates = [
        date(2009, 12, 31),
        date(2010, 1, 1),
        date(2010, 6, 29),
        date(2010, 6, 30),
        None,
    ]
    assert evaluate(grid.window_of("x"), "date", dates) == [-1, 0, 0, 1, None]
    assert evaluate(grid.days_left("x"), "date", dates) == [1, 180, 1, 180, None]
    with pytest.raises(ValueError, match="at least one day"):
        WindowGrid(date(2010, 1, 1), 0)


def test_horizon_includes_day_0_and_excludes_day_180(evaluate):
    death_dates = [
        date(2009, 12, 31),
        date(2010, 1, 1),
        date(2010, 6, 29),
        date(2010, 6, 30),
        None,
    ]
    assert evaluate(
        outcome_label(F.lit(date(2010, 1, 1)), "x"), "date", death_dates
    ) == [0, 1, 1, 0, 0]


def test_age_is_null_for_invalid_birth_year(evaluate):
    ages = evaluate(
        exact_age(F.lit(date(2004, 1, 1)), "x"), "int", [2000, 0, 10_000, None]
    )
    assert ages == [4.0, None, None, None]


def test_indicator_id_is_null_for_non_indicator_names(evaluate):
    names = ["drug_concept_501", "condition_type_-4", "race_8516", "old"]
    assert evaluate(indicators.indicator_id("x"), "string", names) == [
        501,
        -4,
        None,
        None,
    ]


def test_legacy_text_formats_are_parsed_leniently(evaluate):
    assert evaluate(indicators.parse_codes("x"), "string", [" 3,, -1 ,", "", None]) == [
        [3, -1],
        [],
        [],
    ]
    durations = ["-3 days", "12 days 00:00:00", "soon"]
    assert evaluate(indicators.parse_days("x"), "string", durations) == [-3, 12, None]
