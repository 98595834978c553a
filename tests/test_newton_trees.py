"""Tests for trees trained on cached blocks, which match MLlib's trees without its repeated input scans."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from caretrail.models import binned
from caretrail.models.boosting import BoostingConfig
from caretrail.models.classifiers import BoostedTrees
from caretrail.models.training import TrainingSet


@pytest.fixture(scope="module")
def data(spark) -> TrainingSet:
    df = spark.range(2000).selectExpr(
        "id AS person_id",
        "pmod(hash(id, 1), 90) AS old",
        "2000 div (1 + id) AS visits",
        "IF(id % 4 = 0, -999, pmod(hash(id, 2), 200) - 20) AS days",
        "filter(sequence(1L, 12L), code -> pmod(hash(id, code), 10) < id % 10) AS drug_concept_id_list",
    )
    return BoostingConfig().prepare(
        df.withColumn("label", F.expr("int(pmod(hash(person_id), 200) < old)"))
    )


def test_ensemble_reuses_existing_tree_wrappers(data):
    trees = BoostingConfig(rounds=2).fit(data).ensemble.trees
    model = BoostedTrees.of(trees, [1.0, 1.0])
    model.with_log_odds(data.vectors)
    assert list(map(id, model.ensemble.trees)) == list(map(id, trees))


def count_vector_reads(data: TrainingSet, fit) -> int:
    """Return the number of vectors that `fit` reads from the training set."""
    read_count = data.vectors.sparkSession.sparkContext.accumulator(0)

    def record_read(vector):
        read_count.add(1)
        return vector

    features = F.udf(
        record_read, data.vectors.schema["features"].dataType, useArrow=False
    )("features")
    fit(
        TrainingSet(
            data.layout,
            data.vectors.withColumn("features", features),
            data.counts,
            data.source_rows,
        )
    )
    return read_count.value


def test_predict_leaf_values_supports_more_than_256_leaves():
    block = SimpleNamespace(
        size=300, rows=np.arange(300, dtype=np.uint16), offsets=np.arange(301)
    )
    tree = -1.0
    for index in range(300):
        tree = (index, index + 1, float(index), tree)
    assert binned.predict_leaf_values(block, tree).tolist() == list(range(300))
