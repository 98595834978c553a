from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caretrail.llm.quality import (
    FactorizationMachine,
    QualityTrainingConfig,
    score_quality,
    train_quality_model,
)
from caretrail.llm.quality_features import NUM_FEATURES, extract_features
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

LABELS_SCHEMA = "doc_id long, label int"


def extract_text_features(texts):
    return extract_features(
        pa.record_batch(
            {"text": pa.array(texts, pa.string()), "metadata": [[-3, 8]] * len(texts)}
        )
    )


@pytest.fixture(scope="module")
def random_model():
    return FactorizationMachine(
        np.random.default_rng(1).normal(0, 0.1, (NUM_FEATURES + 1, 4))
    )


def test_sum_of_squares_identity_matches_explicit_pairwise_sum(random_model):
    texts = [*EDGE_CASE_TEXTS, generate_text(60, 1)]
    expected = []
    for example in (extract_text_features([text]) for text in texts):
        terms = (
            random_model.parameters[example.features.values] * example.values[:, None]
        )
        interaction_sum = sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        expected.append(
            random_model.parameters[-1, 0] + terms[:, 0].sum() + interaction_sum
        )
    np.testing.assert_allclose(
        random_model.log_odds(extract_text_features(texts)), expected
    )


def test_gradient_matches_finite_differences(random_model):
    features = extract_text_features([generate_text(30, 1), generate_text(9, 2), None])
    labels = np.array([1, 0, 1])
    perturbation = np.random.default_rng(2).normal(
        0, 1e-6, random_model.parameters.shape
    )

    def compute_loss(parameters):
        log_odds = FactorizationMachine(parameters).log_odds(features)
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    loss_delta = compute_loss(random_model.parameters + perturbation) - compute_loss(
        random_model.parameters - perturbation
    )
    assert (
        random_model.gradient(features, labels) * perturbation
    ).sum() == pytest.approx(loss_delta / 2, rel=1e-4)


def test_sharded_training_learns_nonlinear_feature_interaction(corpus, frame):
    # Synthetic XOR-style labels: uppercase text is positive when kind is "sign", lowercase text when kind is null.
    rows = [
        (
            n,
            generate_text(30, n).upper() if n % 2 else generate_text(30, n),
            "sign" if n // 2 % 2 else None,
        )
        for n in range(800)
    ]
    true_labels = {n: int(n % 2 == n // 2 % 2) for n in range(800)}
    docs_df = corpus(rows + rows[:9], "doc_id long, text string, kind string")
    metadata = {"kind": F.col("kind")}
    labels_df = frame(
        LABELS_SCHEMA,
        [
            *list(true_labels.items())[:600] * 2,
            (601, None),
            (602, 7),
            (None, 1),
            (9999, 0),
        ],
    )
    model = train_quality_model(
        docs_df,
        labels_df,
        metadata,
        QualityTrainingConfig(max_examples=500, shard_examples=200, rounds=2),
    )
    scores = dict(score_quality(docs_df, model, metadata).collect())
    assert all(abs(scores[n] - true_labels[n]) < 0.3 for n in range(600, 800))


def test_every_row_is_scored_on_its_full_text(corpus, frame, random_model):
    long_text = generate_text(150_000, 1)
    docs_df = corpus(
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (4, long_text + " !!!" * 50_000),
            (None, "a"),
            (None, "a"),
        ]
    )
    scored_rows = score_quality(docs_df, random_model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == 6 and all(0 < score < 1 for score in scores.values())
    assert scores[1] == scores[2] and scores[3] != scores[4]
    untrained_model = train_quality_model(docs_df, frame(LABELS_SCHEMA, []))
    assert {row.score for row in score_quality(docs_df, untrained_model).collect()} == {
        0.5
    }
