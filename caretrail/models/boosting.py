"""Gradient-boosted tree configuration and training in a single MLlib fit."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.concurrency import run_concurrently
from caretrail.models.classifiers import BoostedTrees
from caretrail.models.risk import ModelInput, RiskModel
from caretrail.models.training import ClassCounts, TrainingSet, fit_feature_layout
from caretrail.operators.sampling import SEED

# MLlib stores every row densely, regardless of sparsity, and a task reads the values up to three times.
MAX_CELLS_PER_TASK = 20_000_000
# Each task also shuffles per-node aggregates. Beyond this depth they cost more than its rows, so use fewer tasks.
_SHALLOW_DEPTH = 8
_DEEP_TASK_FACTOR = 4


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient-boosted trees. Training makes up to `rounds * max_depth` passes over the data.

    `positive_weight` defaults to the ratio of training rows to positive rows.
    `min_leaf_rows` is the minimum row count per leaf, regardless of dataset size. `min_split_gain` is the minimum
    total loss reduction for a split of all rows; it scales proportionally for splits of a subset.
    """

    rounds: int = 150
    max_depth: int = 3
    learning_rate: float = 0.05
    positive_weight: float | None = None
    row_share: float = 1.0
    column_share: float = 0.3
    max_bins: int = 64
    min_leaf_rows: int = 5
    min_split_gain: float = 0.01
    seed: int = SEED

    def weight_of_positives(self, counts: ClassCounts) -> float:
        return float(self.positive_weight or counts.imbalance or 1)

    def row_weight(self, counts: ClassCounts) -> Column:
        return F.expr(f"IF(label = 1, {self.weight_of_positives(counts)}D, 1D)")

    def tree_parameters(self, counts: ClassCounts) -> dict:
        """Return the MLlib parameters for a single tree."""
        total_weight = (
            counts.rows + (self.weight_of_positives(counts) - 1) * counts.positives
        )
        return {
            "maxDepth": self.max_depth,
            "maxBins": self.max_bins,
            "minInstancesPerNode": self.min_leaf_rows,
            # MLlib measures gain as the reduction in target variance, which is 8 times the reduction in mean loss.
            "minInfoGain": 8 * self.min_split_gain / total_weight,
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": repr(float(self.column_share)),
            "weightCol": "weight",
        }

    def prepare(
        self,
        examples: DataFrame,
        split: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> TrainingSet:
        """Build a training set from materialized examples. `split` can assign folds or a holdout set."""
        split_df, layout, counts = run_concurrently(
            examples.sparkSession,
            lambda: split(examples),
            lambda: fit_feature_layout(examples),
            lambda: ClassCounts.of(examples),
        )
        return TrainingSet.of(split_df, layout, counts)

    def fit(self, data: TrainingSet) -> BoostedTrees:
        if data.counts.rows == 0:
            return BoostedTrees()
        tree_params = self.tree_parameters(data.counts)
        gbt = GBTClassifier(
            maxIter=self.rounds,
            stepSize=self.learning_rate,
            seed=self.seed,
            **tree_params,
        )
        max_cells = MAX_CELLS_PER_TASK * (
            1 if self.max_depth <= _SHALLOW_DEPTH else _DEEP_TASK_FACTOR
        )
        return BoostedTrees(
            gbt.fit(
                data.in_tasks_of(max_cells).withColumn(
                    "weight", self.row_weight(data.counts)
                )
            )
        )


def train_boosted(examples: DataFrame, config: BoostingConfig) -> RiskModel:
    """Fit the feature layout and boosted trees on materialized, labelled feature rows."""
    data = config.prepare(examples)
    return RiskModel(data.layout, config.fit(data), ModelInput.of(examples))
