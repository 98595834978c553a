"""Document quality classifier based on a factorization machine (Rendle, 2010) with logistic loss.

Each feature has a weight and a latent factor vector, and pairwise interactions are dot products of those
vectors. The sum over all pairs is half of (the square of the sum minus the sum of the squares), so scoring
is linear in the number of features in a document.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): in each round, one task per shard
trains the model on that shard's examples, and Spark averages the resulting parameters.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.llm.batches import broadcast, apply_text_udf
from caretrail.llm.quality_features import (
    NUM_FEATURES,
    WORD_OFFSET,
    SparseRows,
    extract_features,
)
from caretrail.llm.ragged import RaggedArray
from caretrail.llm.tables import BROADCAST_MAX_KEYS, ScratchDir


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters for the quality model.

    At most `max_examples` labelled documents are used, sampled by a seeded hash of their ids. The penalties
    are L2 regularization strengths relative to the summed loss. Word features are regularized more strongly
    because there are enough of them to overfit noisy labels.
    """

    rank: int = 8
    max_examples: int = 40_000
    shard_examples: int = 5_000
    rounds: int = 4
    steps: int = 100
    batch_size: int = 128
    learning_rate: float = 0.03
    penalty: float = 2.0
    word_penalty: float = 30.0
    seed: int = 1


@dataclass(frozen=True)
class FactorizationMachine:
    """Model with one `parameters` row per feature (weight, then latent factors). The last row holds only the bias."""

    parameters: np.ndarray

    def _terms(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the parameters scaled by feature value, their per-document sums, and each document's log-odds."""
        scaled = (
            self.parameters.take(rows.features.values, axis=0) * rows.values[:, None]
        )
        sums = rows.features.sums(scaled)
        sum_of_squares = rows.features.sums(
            np.einsum("ij,ij->i", scaled[:, 1:], scaled[:, 1:])
        )
        interactions = (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2
        return scaled, sums, self.parameters[-1, 0] + sums[:, 0] + interactions

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        return self._terms(rows)[2]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss."""
        scaled, sums, log_odds = self._terms(rows)
        errors = (_sigmoid(log_odds) - labels) / len(labels)
        doc_indices = rows.features.row_numbers()
        partials = sums[doc_indices] - scaled
        partials[:, 0] = 1
        partials *= (errors[doc_indices] * rows.values)[:, None]
        gradient = np.column_stack(
            [
                np.bincount(rows.features.values, column, NUM_FEATURES + 1)
                for column in partials.T
            ]
        )
        gradient[-1, 0] = errors.sum()
        return gradient.astype(self.parameters.dtype)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _run_adam(
    model: FactorizationMachine,
    rows: SparseRows,
    labels: np.ndarray,
    num_examples: int,
    config: QualityTrainingConfig,
) -> np.ndarray:
    """Run mini-batch Adam on one shard with linear learning rate decay and return the updated parameters."""
    penalties = (
        np.where(
            np.arange(NUM_FEATURES + 1) < WORD_OFFSET,
            config.penalty,
            config.word_penalty,
        )
        / num_examples
    )
    penalties = np.append(penalties[:-1], 0).astype(np.float32)[:, None]
    rng = np.random.default_rng(config.seed)
    parameters = model.parameters.copy()
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, config.steps + 1):
        batch = rng.permutation(len(labels))[: config.batch_size]
        gradient = (
            FactorizationMachine(parameters).gradient(rows.take(batch), labels[batch])
            + penalties * parameters
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient * gradient - second_moment)
        step_size = (
            config.learning_rate * (1 - (step - 1) / config.steps) / (1 - 0.9**step)
        )
        parameters -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
    return parameters


def _build_input_columns(metadata: Mapping[str, Column] | None) -> dict[str, Column]:
    hashes = [
        F.xxhash64(F.lit(name), value.cast("string"))
        for name, value in (metadata or {}).items()
    ]
    return {
        "text": F.col("text").cast("string"),
        "metadata": F.array(*hashes).cast("array<long>"),
    }


def _build_examples(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Mapping[str, Column] | None,
    config: QualityTrainingConfig,
) -> DataFrame:
    """Return one training example per sampled document: `doc_id`, `label`, `features` and `values`."""

    def featurize(batch: pa.RecordBatch) -> list:
        rows = extract_features(batch)
        return [
            rows.features.as_lists(),
            rows.features.with_values(rows.values).as_lists(),
        ]

    valid_labels_df = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_df = valid_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_df = matched_df.orderBy(
        F.xxhash64(F.lit(config.seed), "doc_id"), "doc_id"
    ).limit(config.max_examples)
    sampled_df = (
        F.broadcast(sampled_df)
        if config.max_examples <= BROADCAST_MAX_KEYS
        else sampled_df
    )
    inputs_df = docs.select(
        "doc_id",
        *[
            column.alias(name)
            for name, column in _build_input_columns(metadata).items()
        ],
    )
    schema = "features array<int>, values array<float>"
    features_col = apply_text_udf(
        featurize, schema, text=F.col("text"), metadata=F.col("metadata")
    )
    examples_df = inputs_df.join(sampled_df, "doc_id").select(
        "doc_id", "label", features_col.alias("row")
    )
    return (
        examples_df.groupBy("doc_id", "label")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "label", "row.*")
    )


def _train_and_average_shards(
    sharded_df: DataFrame,
    model: FactorizationMachine,
    num_examples: int,
    config: QualityTrainingConfig,
) -> np.ndarray:
    """Run one training round and return the mean of the shards' parameters, weighted by example count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        features, values = (
            RaggedArray.of_lists(shard[name].combine_chunks())
            for name in ("features", "values")
        )
        fitted_params = _run_adam(
            model,
            SparseRows(features, values.values),
            shard["label"].to_numpy(),
            num_examples,
            config,
        )
        # Use fixed-point integers so the sum is order-independent and training is reproducible.
        weighted_params = np.rint(
            fitted_params.T.astype(np.float64) * len(shard) / num_examples * 2**32
        ).astype(np.int64)
        return pa.table(
            [np.arange(len(fitted_params)), *weighted_params],
            names=["feature", *param_columns],
        )

    param_columns = [f"p{i}" for i in range(config.rank + 1)]
    weighted_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, ", ".join(f"{name} long" for name in ["feature", *param_columns])
    )
    totals = (
        weighted_df.groupBy("feature").sum(*param_columns).toArrow().sort_by("feature")
    )
    return (np.column_stack(totals.columns[1:]) / 2**32).astype(np.float32)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Mapping[str, Column] | None = None,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> FactorizationMachine:
    """Fit a model on the documents that `labels` (`doc_id`, `label`) marks as good (1) or bad (0).

    `metadata` maps feature names to categorical expressions over the document columns; null is its own category.
    Other label values and labels with no matching document are ignored. Multiple labels for a document are averaged.
    Rows that share an id are deduplicated to one example. With no examples, the model scores every document 0.5.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        examples_df = scratch.table(_build_examples(docs, labels, metadata, config))
        num_examples = examples_df.count()
        parameters = np.zeros((NUM_FEATURES + 1, config.rank + 1), np.float32)
        if not num_examples:
            return FactorizationMachine(parameters)

        parameters[:-1, 1:] = np.random.default_rng(config.seed).normal(
            0, 0.02, (NUM_FEATURES, config.rank)
        )
        num_shards = ceil(num_examples / config.shard_examples)
        shard_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)).cast("int")
        # With so few shards, hash partitioning would assign several to the same task.
        sharded_df = examples_df.withColumn("shard", shard_id).repartitionById(
            num_shards, "shard"
        )
        for round_num in range(1, config.rounds + 1):
            round_config = replace(
                config,
                seed=config.seed + round_num,
                learning_rate=config.learning_rate / round_num,
            )
            parameters = _train_and_average_shards(
                sharded_df, FactorizationMachine(parameters), num_examples, round_config
            )
    return FactorizationMachine(parameters)


def score_quality(
    docs: DataFrame,
    model: FactorizationMachine,
    metadata: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the full text is good quality, for each input row.

    `metadata` must match what was used in training. Null text is scored as empty text. Ids are passed through
    unchanged, including nulls and duplicates. An empty corpus returns no rows.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def score_batch(batch: pa.RecordBatch) -> list:
        return [_sigmoid(broadcast_model.value.log_odds(extract_features(batch)))]

    return docs.select(
        "doc_id",
        apply_text_udf(score_batch, "score double", **_build_input_columns(metadata))[
            "score"
        ].alias("score"),
    )
