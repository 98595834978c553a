"""Training data shared by all trainers: examples vectorized once, with their feature layout and class counts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame

from caretrail.concurrency import MAX_CONCURRENT_ACTIONS
from caretrail.features.layout import FeatureLayout
from caretrail.sources.workspace import checkpoint_dataframe

# Identifier, label and split/sampling metadata columns.
NON_FEATURE_COLUMNS = (
    "window_id",
    "person_id",
    "anchor_date",
    "label",
    "is_test",
    "split",
    "fold",
    "copies",
)

# The minimum avoids over-partitioning small tables; the maximum keeps a task's rows within memory on large ones.
_MIN_ROWS_PER_TASK = 8_000
_MAX_ROWS_PER_TASK = 500_000

PARTITIONS_SETTING = "spark.caretrail.training.partitions"
LARGE_ROWS_SETTING = "spark.caretrail.training.largeRows"


def get_num_partitions(df: DataFrame, row_count: int, concurrent_fits: int = 1) -> int:
    """Return the number of partitions to use for iterative training.

    MLlib samples per partition, so the count is derived from the row count and `PARTITIONS_SETTING`.
    It never depends on cluster size, which must not affect the fitted model.
    """
    configured_partitions = int(df.sparkSession.conf.get(PARTITIONS_SETTING, "8"))
    total_tasks = min(2 * configured_partitions, row_count / _MIN_ROWS_PER_TASK)
    tasks_per_fit = min(configured_partitions, math.ceil(total_tasks / concurrent_fits))
    return max(1, tasks_per_fit, math.ceil(row_count / _MAX_ROWS_PER_TASK))


def repartition_deterministically(
    df: DataFrame, row_count: int, key_cols: Sequence[str]
) -> DataFrame:
    """Repartition and sort within partitions by the columns that uniquely identify a row.

    MLlib samples by row position, so this makes training reproducible regardless of the input file layout.
    """
    return df.repartition(
        get_num_partitions(df, row_count), *key_cols
    ).sortWithinPartitions(*key_cols)


def fit_feature_layout(
    examples: DataFrame, extra_feature_cols: Sequence[str] = ()
) -> FeatureLayout:
    """Fit a layout on all columns except `NON_FEATURE_COLUMNS`, but including any in `extra_feature_cols`.

    All indicators are included, however rare. For windowed rows, they are ordered by first occurrence.
    """
    exclude = [name for name in NON_FEATURE_COLUMNS if name not in extra_feature_cols]
    return FeatureLayout.fit(
        examples,
        exclude,
        first_by="window_id" if "window_id" in examples.columns else None,
    )


@dataclass(frozen=True)
class ClassCounts:
    rows: int
    positives: int

    @classmethod
    def of(cls, examples: DataFrame) -> Self:
        return cls(*examples.selectExpr("count(*)", "count_if(label = 1)").first())

    @property
    def has_both(self) -> bool:
        return 0 < self.positives < self.rows

    @property
    def imbalance(self) -> int | None:
        """The ratio of total rows to positive rows, rounded half to even, or None if there are no positives."""
        return round(Fraction(self.rows, self.positives)) if self.positives else None


@dataclass(frozen=True)
class TrainingSet:
    """Vectorized training examples. `vectors` contains the metadata columns and `features`.

    `source_rows` is the row count of the original training set and is preserved in its subsets.
    """

    layout: FeatureLayout
    vectors: DataFrame
    counts: ClassCounts
    source_rows: int

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        layout: FeatureLayout,
        counts: ClassCounts | None = None,
    ) -> Self:
        """Vectorize materialized examples and checkpoint them in a deterministic order."""
        counts = counts or ClassCounts.of(examples)
        meta_cols = [name for name in NON_FEATURE_COLUMNS if name in examples.columns]
        df = repartition_deterministically(
            examples,
            counts.rows,
            meta_cols if "person_id" in meta_cols else examples.columns,
        )
        vectors = (
            layout.vectorize(df)
            .select(*meta_cols, "features")
            .withMetadata("features", {})
        )
        return cls(layout, checkpoint_dataframe(vectors), counts, counts.rows)

    @property
    def is_large(self) -> bool:
        """Whether forests and hyperparameter searches should train on cached blocks because MLlib would be too slow.

        Both paths use the same splitting rules, but the same seed samples different rows and columns.
        """
        threshold = int(self.vectors.sparkSession.conf.get(LARGE_ROWS_SETTING, "50000"))
        return self.counts.rows > 0 and self.source_rows > threshold

    def where(self, condition: str) -> Self:
        vectors = self.vectors.where(condition)
        return replace(self, vectors=vectors, counts=ClassCounts.of(vectors))

    def narrowed_to(self, layout: FeatureLayout) -> Self:
        """Return the training set projected onto the features in `layout`."""
        return replace(
            self, layout=layout, vectors=self.layout.narrow(self.vectors, layout)
        )

    def in_tasks_of(self, max_cells: int) -> DataFrame:
        """Return the vectors, repartitioned if the cells (rows x columns) per partition would exceed `max_cells`."""
        partitions = math.ceil(self.counts.rows * len(self.layout.names) / max_cells)
        if partitions <= 1 or partitions <= self.vectors.rdd.getNumPartitions():
            return self.vectors
        return self.vectors.repartition(
            partitions, *self.vectors.columns
        ).sortWithinPartitions(*self.vectors.columns)

    def shared_by(self, num_fits: int) -> Self:
        """Coalesce the training set into fewer partitions for use by `num_fits` concurrent fits.

        Each output partition merges about the same number of input partitions to avoid straggler tasks.
        """
        current = get_num_partitions(self.vectors, self.source_rows)
        target = get_num_partitions(
            self.vectors, self.counts.rows, min(num_fits, MAX_CONCURRENT_ACTIONS)
        )
        return replace(
            self,
            vectors=self.vectors.coalesce(
                math.ceil(current / max(current // target, 1))
            ),
        )
