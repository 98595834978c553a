"""Tests for trainers, classifiers and searches on a small synthetic dataset with a known signal."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from caretrail.frames import create_local_df
from caretrail.models import ace
from caretrail.models.ace import PRIOR_ROWS, rank_by_ace
from caretrail.models.boosting import BoostingConfig
from caretrail.models.training import ClassCounts, TrainingSet, fit_feature_layout
from caretrail.operators.sampling import with_folds
from tests.helpers import assert_same_rows, to_sorted_rows

BOOSTING_PARAMS = BoostingConfig(
    rounds=3, max_depth=2, positive_weight=1.0, column_share=1.0, min_leaf_rows=5
)
KEY_COLUMNS = ("person_id", "window_id")


@pytest.fixture(scope="module")
def examples(spark):
    """Drug 1 raises the risk in window 0 and drug 2 in window 2. Window 1 has no positives."""
    rng = random.Random(1)
    rows = [(0, 0, 0, None, [99])]
    for person_id in range(1, 301):
        for window_id, high_risk_drug in enumerate((1, None, 2)):
            drugs = [drug for drug in range(1, 9) if rng.random() < 0.3]
            label = int(
                rng.random()
                < (0.8 if high_risk_drug in drugs else 0.05 if high_risk_drug else 0)
            )
            rows.append(
                (person_id, window_id, label, rng.choice((None, 40, 80)), drugs)
            )
    ddl = "person_id bigint, window_id int, label int, old int, drug_concept_id_list array<bigint>"
    return create_local_df(spark, rows, ddl)


@pytest.fixture(scope="module")
def data(examples) -> TrainingSet:
    return BOOSTING_PARAMS.prepare(examples, with_folds)


def collect_scores(classifier, vectors_df) -> list[tuple]:
    return to_sorted_rows(
        classifier.with_score(vectors_df).select(*KEY_COLUMNS, "score")
    )


def test_imbalance_is_rows_per_positive_rounded_half_to_even():
    assert [ClassCounts(*counts).imbalance for counts in ((5, 2), (7, 2), (7, 0))] == [
        2,
        4,
        None,
    ]


def test_positive_weight_defaults_to_training_set_imbalance(data):
    train_set = data.where("window_id = 0")
    weights = (None, train_set.counts.imbalance, data.counts.imbalance)
    models = [
        replace(BOOSTING_PARAMS, positive_weight=weight).fit(train_set)
        for weight in weights
    ]
    default_scores, train_weight_scores, overall_weight_scores = (
        collect_scores(model, data.vectors) for model in models
    )
    assert default_scores == train_weight_scores != overall_weight_scores


def test_tree_splits_on_rare_code_in_large_dataset(spark):
    codes_expr = "IF(id % 1000 = 0, array(1L, 2), array(IF(id = 1, 3L, 1))) AS drug_concept_id_list"
    df = spark.range(45_000).selectExpr(
        "id AS person_id", "int(id % 1000 = 0 OR id % 17 = 0) AS label", codes_expr
    )
    config = BoostingConfig(rounds=1, column_share=1.0)
    train_set = config.prepare(df)
    assert train_set.layout.names == [
        "drug_concept_1",
        "drug_concept_2",
        "drug_concept_3",
    ]
    assert config.fit(train_set).nodes[0][0]["feature"] == 1


def test_splits_require_min_split_gain(data):
    assert [
        len(tree)
        for tree in replace(BOOSTING_PARAMS, min_split_gain=1000.0).fit(data).nodes
    ] == [1, 1, 1]


def test_fit_is_independent_of_input_partitioning(examples):
    config = replace(BOOSTING_PARAMS, row_share=0.5)
    original, repartitioned = (
        config.prepare(df) for df in (examples, examples.repartition(7))
    )
    assert collect_scores(config.fit(original), original.vectors) == collect_scores(
        config.fit(repartitioned), repartitioned.vectors
    )


@pytest.mark.parametrize("fits", [1, 3, 5, 30])
def test_concurrent_fits_get_equal_sized_partitions(spark, data, fits):
    num_rows = 240_000
    shared_set = TrainingSet(
        data.layout, spark.range(0, num_rows, 1, 8), ClassCounts(num_rows, 1), num_rows
    ).shared_by(fits)
    assert (
        len(
            {
                size
                for _, size in shared_set.vectors.groupBy(F.spark_partition_id())
                .count()
                .collect()
            }
        )
        == 1
    )


def test_tree_scores_match_mllib(data):
    model = BOOSTING_PARAMS.fit(data)
    expected_df = model.ensemble.transform(data.vectors).select(
        *KEY_COLUMNS, vector_to_array(F.col("probability"))[1]
    )
    assert_same_rows(collect_scores(model, data.vectors), expected_df)


def test_staged_log_odds_match_truncated_ensembles(data):
    model = BOOSTING_PARAMS.fit(data)
    staged_df = model.with_leaves(data.vectors).withColumn(
        "by_size", model.log_odds_by_size()
    )
    for num_trees in range(4):
        expected_df = (
            model.first(num_trees)
            .with_log_odds(data.vectors)
            .select(*KEY_COLUMNS, "log_odds")
        )
        assert_same_rows(
            staged_df.select(*KEY_COLUMNS, F.col("by_size")[num_trees]), expected_df
        )
        assert_same_rows(
            staged_df.select(*KEY_COLUMNS, model.log_odds_of_first(F.lit(num_trees))),
            expected_df,
        )


def test_ace_raises_if_it_does_not_converge(examples, monkeypatch):
    monkeypatch.setattr(ace, "MAX_PASSES", 0)
    with pytest.raises(ArithmeticError, match="no convergence"):
        rank_by_ace(examples, fit_feature_layout(examples))


def test_ace_matches_closed_form_ridge_solution(examples):
    df = examples.drop("old")
    layout = fit_feature_layout(df)
    pdf = df.toPandas()
    codes = [int(name.rpartition("_")[2]) for name in layout.names]
    design_matrix = np.array(
        [[code in drugs for code in codes] for drugs in pdf.drug_concept_id_list],
        dtype=float,
    )
    target = (pdf.label - pdf.label.mean()) / pdf.label.std(ddof=0)
    centred = design_matrix - design_matrix.mean(axis=0)
    coefficients = np.linalg.solve(
        centred.T @ centred + PRIOR_ROWS * np.eye(len(codes)), centred.T @ target
    )

    ranking = rank_by_ace(df, layout).toPandas().set_index("feature").loc[layout.names]
    assert ranking.strength.tolist() == pytest.approx(
        np.abs(coefficients) * design_matrix.std(axis=0), abs=5e-3
    )
    correlations = [
        abs(np.corrcoef(column, target)[0, 1]) for column in design_matrix.T
    ]
    assert ranking.maximal_correlation.tolist() == pytest.approx(correlations)
