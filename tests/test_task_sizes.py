"""Partition sizes in gradient boosting training stay bounded regardless of row and column count."""

import pytest
from pyspark.sql import functions as F

from caretrail.models import boosting
from caretrail.models.boosting import BoostingConfig


@pytest.mark.parametrize("fits", [1, 3])
def test_fit_bounds_partition_size_for_wide_table(spark, monkeypatch, fits):
    def count_rows_per_partition(_, df) -> list[int]:
        return [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]

    monkeypatch.setattr(boosting.GBTClassifier, "fit", count_rows_per_partition)
    select_exprs = [
        "id AS person_id",
        "int(id % 2) AS label",
        "array(id % 10000) AS drug_concept_id_list",
    ]
    training_data = BoostingConfig().prepare(
        spark.range(12_000).selectExpr(*select_exprs)
    )
    partition_sizes = BoostingConfig().fit(training_data.shared_by(fits)).ensemble
    assert sum(partition_sizes) == 12_000
    assert max(partition_sizes) * len(training_data.layout.names) < 22_000_000
