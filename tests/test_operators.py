"""Tests for the generic operators against brute-force results, using the query plans chosen for large tables."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caretrail.operators import sampling
from caretrail.operators.chains import resolve_chains
from caretrail.operators.cleaning import (
    cast_day_counts,
    fill_missing,
    first_per_key,
    last_per_key,
)
from caretrail.operators.histograms import build_value_histograms
from caretrail.operators.joins import salted_join, broadcast_if_small, skew_join
from caretrail.operators.ordering import with_row_number, with_running_totals
from caretrail.operators.profiling import (
    find_constant_columns,
    find_narrow_types,
    find_redundant_columns,
    with_narrow_types,
)
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    max_partition_fraction,
    to_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_skew_join_splits_hot_key_with_adjacent_aggregations(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 4 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    max_df = df.groupBy("key").agg(F.max("value").alias("top"))
    below_max_df = (
        skew_join(df, max_df, "key")
        .groupBy("key")
        .agg(F.count_if(F.col("value") < F.col("top")))
    )
    assert "skew=true" in get_final_plan(below_max_df)


def test_skew_join_rejects_mismatched_key_types(frame):
    with pytest.raises(TypeError, match="same types"):
        skew_join(frame("key int", [(1,)]), frame("key bigint", [(1,)]), "key")


@pytest.mark.parametrize(
    ("size", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_max_rows(spark, size, join):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(size), max_rows=10), "id"
    )
    assert join in get_final_plan(joined_df)
    assert joined_df.count() == size


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_plain_join_and_balances_duplicate_rows(spark, frame, how):
    df = spark.range(0, 30_000, 1, 4).selectExpr(
        "IF(id % 10 < 8, 1L, nullif(id % 20, 9)) AS key"
    )
    lookup_df = frame(
        "key bigint, name string", [(1, "a"), (1, "b"), (8, "c"), (3, "d"), (None, "e")]
    )
    joined_df = salted_join(df, lookup_df, "key", how)
    assert_same_rows(
        *(
            result.groupBy(result.columns).count()
            for result in (joined_df, df.join(lookup_df, "key", how))
        )
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_running_totals_reset_per_group(frame):
    rng = random.Random(1)
    groups = (None, "a", "hot", "hot", "hot")
    rows = [
        (rng.choice(groups), position, rng.randint(-5, 9)) for position in range(600)
    ]
    running_totals, expected = Counter(), []
    for group, position, value in reversed(rows):
        running_totals[group] += value
        expected.append((group, position, value, running_totals[group]))
    df = frame("part string, place int, value bigint", rows)
    result_df = with_running_totals(
        df, [F.desc("place")], {"sum": "value"}, by=["part"]
    )
    expected_with_totals = [(*row, running_totals[row[0]]) for row in expected]
    assert_same_rows(
        result_df.select(*df.columns, "sum", "sum_total"), expected_with_totals
    )


def test_row_numbering_avoids_single_partition(spark):
    result_df = with_row_number(spark.range(20_000), ["id"])
    assert (
        max_partition_fraction(
            result_df.where("position = id + 1 AND position_total = 20000")
        )
        < 0.2
    )
    assert result_df.where("position <> id + 1").isEmpty()


def test_resolve_chains_matches_brute_force_traversal(frame):
    rng = random.Random(1)
    links = {
        0: None,
        **{key: key - 1 for key in range(1, 300)},
        300: 300,
        301: 302,
        302: 301,
        303: -1,
    }
    links |= {key: rng.randrange(290, 500) for key in range(304, 500)}

    def traverse(key: int) -> tuple:
        node, depth = key, 0
        while links[node] in links:
            node, depth = links[node], depth + 1
            if depth > len(links):
                return key, "loop", None, None
        return key, "complete" if links[node] is None else "broken", node, depth

    links_df = frame("key bigint, link bigint", links.items())
    assert_same_rows(resolve_chains(links_df, "key", "link"), map(traverse, links))


def test_chains_with_shared_root_are_evenly_partitioned(spark):
    star_graph_df = spark.range(8000).selectExpr(
        "id AS key", "IF(id = 0, NULL, 0L) AS link"
    )
    assert max_partition_fraction(resolve_chains(star_graph_df, "key", "link")) < 0.4


@pytest.mark.parametrize(("data_type", "value"), [("int", 5), ("string", "five")])
def test_deduplication_preserves_entire_row_including_nulls(frame, data_type, value):
    df = frame(
        f"key int, place int, value {data_type}",
        [(1, 2, value), (1, 1, None), (1, 1, None)],
    )
    assert to_sorted_rows(first_per_key(df, ["key"], ["place"], F.count("*"))) == [
        (1, 1, None, 3)
    ]
    assert to_sorted_rows(last_per_key(df, ["key"], ["place"])) == [(1, 2, value)]


def test_missing_values_are_filled_by_column_type(frame):
    df = frame(
        "old double, days_since int, name string", [(None, None, None), (70.9, 3, "x")]
    )
    assert to_sorted_rows(fill_missing(df, -999, {"name": "Unknown"})) == [
        (-999, -999, "Unknown"),
        (70.9, 3, "x"),
    ]
    assert to_sorted_rows(cast_day_counts(df)) == [(0, 0, None), (70, 3, "x")]


@pytest.mark.parametrize(
    ("size", "estimate"), [(0, 1000), (101, 1000), (101, 10**4), (5000, 1000)]
)
def test_exact_sample_selects_lowest_hashes(frame, size, estimate):
    keys = [*range(400), *range(300), *[7] * 300]
    expected_keys = sorted(
        keys, key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest()
    )[:size]
    population_df = frame("key int", zip(keys))
    sample_df = sampling.exact_sample(
        population_df, sampling.seeded_hash(42, "key"), size, estimate
    )
    assert_same_rows(sample_df, zip(expected_keys))


def test_folds_depend_on_seed_but_not_row_order(frame):
    rows = [(person_id, int(person_id % 9 == 0)) for person_id in range(-50, 450)]
    forward_df, reversed_df = (
        frame("person_id bigint, label int", ordered_rows)
        for ordered_rows in (rows, rows[::-1] * 2)
    )
    folds = to_sorted_rows(sampling.assign_folds(forward_df))
    assert folds == to_sorted_rows(sampling.assign_folds(reversed_df.repartition(5)))
    assert folds != to_sorted_rows(sampling.assign_folds(forward_df, seed=1))


def test_invalid_split_parameters_raise(frame):
    people_df = frame("person_id bigint, label int", [])
    with pytest.raises(ValueError, match="two folds"):
        sampling.assign_folds(people_df, folds=1)
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.assign_holdout(people_df, share=1.5)


def test_columns_are_redundant_if_they_map_one_to_one(frame):
    df = frame(
        "a int, b string, c int", [(1, None, 4), (2, "x", 5), (3, "y", 6), (3, "y", 4)]
    )
    assert to_sorted_rows(find_redundant_columns(df)) == [
        ("a", 3, None),
        ("b", 3, "a"),
        ("c", 3, None),
    ]


def test_constant_columns_distinguish_null_from_empty_string(frame):
    df = frame(
        "a string, b string, c string, d string",
        [(None, "", None, "x"), (None, "", "", "X")],
    )
    expected = [
        ("a", True, True),
        ("b", True, False),
        ("c", False, False),
        ("d", False, False),
    ]
    assert to_sorted_rows(find_constant_columns(df)) == expected


def test_type_narrowing_is_lossless(frame):
    cases = {
        "a int": ((0, 1), "boolean"),
        "b int": ((1, 1), "tinyint"),
        "c bigint": ((-128, 127), "tinyint"),
        "d double": ((0.0, 128.0), "smallint"),
        "e bigint": ((0, 2**63 - 1), "bigint"),
        "f double": ((0.5, 2.0**70), "float"),
        "g double": ((0.1, 1.0), "double"),
    }
    values, expected_types = zip(*cases.values())
    df = frame(", ".join(cases), zip(*values))
    narrowed_df = with_narrow_types(df, find_narrow_types(df))
    assert tuple(data_type for _, data_type in narrowed_df.dtypes) == expected_types
    assert to_sorted_rows(narrowed_df) == to_sorted_rows(df)


def test_histogram_centres_bins_on_constant_column_value(frame):
    histogram_df = build_value_histograms(frame("x int", [(3,), (3,)]), {"x": 2})
    assert to_sorted_rows(histogram_df) == [
        ("x", 1, 2.5, 3.0, 0),
        ("x", 2, 3.0, 3.5, 2),
    ]
