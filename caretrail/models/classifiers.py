"""Fitted binary classifiers that map a `features` vector to the log-odds of the positive class."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Self

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.numbers import array_literal
from caretrail.operators.metrics import MIN_PROBABILITY
from caretrail.sources import filesystem
from caretrail.sources.workspace import write_temporary


def log_odds_to_probability(log_odds: str) -> Column:
    """Convert a log-odds SQL expression to a probability using the sigmoid function."""
    return F.expr(f"1 / (1 + exp(-({log_odds})))")


def read_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the node table of a saved MLlib ensemble. Node IDs follow a pre-order traversal of each tree.

    `cover` is the total sample weight at a node. Leaves have negative `left` and `right` child IDs.
    """
    return (
        spark.read.parquet(filesystem.join(path, "data"))
        .select("treeID", "nodeData.*")
        .selectExpr(
            "treeID AS tree",
            "id",
            "leftChild AS left",
            "rightChild AS right",
            "split.featureIndex AS feature",
            "get(split.leftCategoriesOrThreshold, 0) AS threshold",
            "impurityStats[0] AS cover",
            "gain",
            "prediction",
        )
    )


class Classifier(ABC):
    @abstractmethod
    def with_log_odds(
        self, vectors: DataFrame, output_col: str = "log_odds"
    ) -> DataFrame:
        """Add a column with the log-odds of the positive class."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> dict:
        """Write large artifacts to the new directory `path` and return the rest as JSON-serializable metadata."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> Self:
        """Load a classifier from the artifacts and metadata produced by `save`."""

    def with_score(self, vectors: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the positive class probability, in [0, 1]. Each row is scored independently."""
        return self.with_log_odds(vectors, output_col).withColumn(
            output_col, log_odds_to_probability(output_col)
        )


@dataclass(frozen=True)
class LinearModel(Classifier):
    intercept: float
    weights: list[float]

    def with_log_odds(
        self, vectors: DataFrame, output_col: str = "log_odds"
    ) -> DataFrame:
        weights = array_literal(self.weights)
        vector = F.unwrap_udt("features")

        def apply_weight(value: Column, position: Column) -> Column:
            # Dense vectors have no indices, so a value's position is its feature index.
            return value * weights[F.coalesce(vector["indices"][position], position)]

        terms = F.transform(vector["values"], apply_weight)
        return vectors.withColumn(
            output_col,
            F.aggregate(terms, F.lit(self.intercept), lambda acc, x: acc + x),
        )

    def save(self, spark: SparkSession, path: str) -> dict:
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> Self:
        return cls(**metadata)


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """An MLlib gradient-boosted ensemble. The log-odds are twice the weighted sum of the tree predictions.

    If there is no ensemble (e.g. the training set was empty), every row scores 0.5.
    """

    ensemble: GBTClassificationModel | None = None

    @classmethod
    def of(
        cls, trees: Sequence[DecisionTreeRegressionModel], weights: Sequence[float]
    ) -> Self:
        """Build an ensemble from individual trees. The MLlib constructor is public but has no Python wrapper."""
        if not trees:
            return cls()
        jvm = SparkSession.active()._jvm
        tree_type = getattr(
            jvm, "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
        )
        ensemble = GBTClassificationModel()
        ensemble._java_obj = getattr(
            jvm, "org.apache.spark.ml.classification.GBTClassificationModel"
        )(
            ensemble.uid,
            JavaWrapper._new_java_array([tree._java_obj for tree in trees], tree_type),
            JavaWrapper._new_java_array(list(weights), jvm.double),
        )
        # Prepopulate the cache so PySpark does not re-wrap every tree before the first prediction.
        vars(ensemble)["trees"] = list(trees)
        return cls(ensemble)

    @property
    def size(self) -> int:
        return self.ensemble.getNumTrees if self.ensemble else 0

    def first(self, num_trees: int) -> Self:
        """Return the model truncated to its first `num_trees` trees."""
        if num_trees >= self.size:
            return self
        return self.of(
            self.ensemble.trees[:num_trees], self.ensemble.treeWeights[:num_trees]
        )

    def with_log_odds(
        self, vectors: DataFrame, output_col: str = "log_odds"
    ) -> DataFrame:
        if self.ensemble is None:
            return vectors.withColumn(output_col, F.lit(0.0))
        log_odds = 2 * vector_to_array(F.col("rawPrediction"))[1]
        predictions_df = self.ensemble.transform(vectors).withColumn(
            output_col, log_odds
        )
        return predictions_df.drop("rawPrediction", "probability", "prediction")

    def with_leaves(self, vectors: DataFrame) -> DataFrame:
        """Replace `features` with `leaves`, an array of the row's leaf index in each tree."""
        passthrough_df = vectors.drop("features")
        if self.ensemble is None:
            return passthrough_df.withColumn("leaves", array_literal([], "int"))
        predictions_df = self.ensemble.transform(
            vectors, {self.ensemble.leafCol: "leaves"}
        )
        leaves = vector_to_array(F.col("leaves")).cast("array<int>")
        return predictions_df.select(*passthrough_df.columns, leaves.alias("leaves"))

    def log_odds_of_first(self, num_trees: Column) -> Column:
        """Compute the log-odds from `leaves` using the first `num_trees` trees."""
        return F.aggregate(
            F.slice(self._steps(), 1, num_trees),
            F.lit(0.0),
            lambda acc, step: acc + step,
        )

    def log_odds_by_size(self) -> Column:
        """Compute an array of cumulative log-odds from `leaves`. Element n uses the first n trees, from n = 0."""

        def append_running_total(acc: Column, step: Column) -> Column:
            return F.concat(acc, F.array(F.element_at(acc, -1) + step))

        return F.aggregate(self._steps(), array_literal([0.0]), append_running_total)

    @cached_property
    def nodes(self) -> list[list[dict]]:
        """Each tree's `read_tree_nodes` rows, sorted by ID, with each leaf's log-odds contribution as `step`."""
        if self.ensemble is None:
            return []
        spark = SparkSession.active()
        weights = self.ensemble.treeWeights
        path = write_temporary(
            spark, "trees", lambda temp_dir: self.save(spark, temp_dir)
        )
        trees = [[] for _ in weights]
        for node in read_tree_nodes(spark, path).toArrow().sort_by("id").to_pylist():
            trees[node["tree"]].append(
                node | {"step": 2 * weights[node["tree"]] * node["prediction"]}
            )
        return trees

    def _steps(self) -> Column:
        """Look up each tree's log-odds contribution from `leaves`. MLlib indexes leaves from left to right."""
        steps = [
            [node["step"] for node in tree if node["left"] < 0] for tree in self.nodes
        ]
        return F.zip_with(
            array_literal(steps, "array<double>"),
            "leaves",
            lambda tree, leaf: tree[leaf],
        )

    def save(self, spark: SparkSession, path: str) -> dict:
        if self.ensemble is not None:
            self.ensemble.write().session(spark).save(path)
        return {"trees": self.size}

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> Self:
        return cls(
            GBTClassificationModel.read().session(spark).load(path)
            if metadata["trees"]
            else None
        )


@dataclass(frozen=True)
class AveragedTrees(Classifier):
    """An MLlib random forest. The score is the mean of the per-tree probabilities, or 0.5 if there is no forest."""

    forest: RandomForestClassificationModel | None = None

    def with_score(self, vectors: DataFrame, output_col: str = "score") -> DataFrame:
        if self.forest is None:
            return vectors.withColumn(output_col, F.lit(0.5))
        # Use 1 - P(class 0), since a forest trained without positives has no class 1.
        score = 1 - vector_to_array(F.col("probability"))[0]
        predictions_df = self.forest.transform(vectors).withColumn(output_col, score)
        return predictions_df.drop("rawPrediction", "probability", "prediction")

    def with_log_odds(
        self, vectors: DataFrame, output_col: str = "log_odds"
    ) -> DataFrame:
        odds = f"greatest({output_col}, {MIN_PROBABILITY}) / greatest(1 - {output_col}, {MIN_PROBABILITY})"
        return self.with_score(vectors, output_col).withColumn(
            output_col, F.expr(f"ln({odds})")
        )

    def save(self, spark: SparkSession, path: str) -> dict:
        if self.forest is not None:
            self.forest.write().session(spark).save(path)
        return {"trees": self.forest.getNumTrees if self.forest else 0}

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> Self:
        reader = RandomForestClassificationModel.read().session(spark)
        return cls(reader.load(path) if metadata["trees"] else None)
