"""Helpers shared by the training, tuning and streaming jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from caretrail.features.builder import LABEL
from caretrail.features.standard import window_table
from caretrail.functions.dates import WINDOW_DAYS
from caretrail.models.boosting import BoostingConfig, train_boosted
from caretrail.operators.metrics import compute_score_metrics
from caretrail.operators.sampling import is_test_person
from caretrail.sources.outputs import OutputFolder
from caretrail.sources.tables import InputFolder

MODEL_DIR_NAME = "model"
CLASS_WEIGHTED_TREES = BoostingConfig()
UNWEIGHTED_TREES = BoostingConfig(positive_weight=1.0)


def to_examples(features: DataFrame, label_column: str = LABEL) -> DataFrame:
    """Rename the label column to `label`, and add `is_test` to flag people held out from all fitting."""
    return features.withColumnRenamed(label_column, "label").withColumn(
        "is_test", is_test_person()
    )


def build_window_examples(
    input_dir: str,
    output: OutputFolder,
    window_days: int = WINDOW_DAYS,
    resume: bool = False,
) -> DataFrame:
    """Build and write the windowed training table, or reuse a previous run's table if `resume` is set."""
    build_table = partial(
        window_table, InputFolder(output.spark, input_dir), window_days=window_days
    )
    table_name = (
        "windows_train"
        if window_days == WINDOW_DAYS
        else f"windows_train_{window_days}_days"
    )
    return to_examples(output.write_or_resume(build_table, table_name, resume))


def train_and_save(
    examples: DataFrame, output: OutputFolder, boosting_config: BoostingConfig
) -> str:
    """Fit boosted trees on the full training split, save the model and return its path."""
    train_boosted(examples.where("NOT is_test"), boosting_config).save(
        output.spark, output.path(MODEL_DIR_NAME)
    )
    return output.path(MODEL_DIR_NAME)


def collect_metrics_by_group(
    predictions: DataFrame, group_columns: Sequence[str]
) -> list[dict]:
    """Collect `compute_score_metrics` results for a few groups, such as folds or splits, for a job report."""
    return [
        row.asDict()
        for row in sorted(compute_score_metrics(predictions, group_columns).collect())
    ]
