"""Jobs that evaluate a risk score.

`scores` is the path to any Parquet table with a binary `label` and a `score`, such as the `scores.parquet`
of a training job. If it is omitted, the jobs evaluate `score_visits_by_age` on the input folder: a baseline
that needs no training and that any model must outperform.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.models.baseline import score_visits_by_age
from caretrail.operators import metrics
from caretrail.operators.sampling import NUM_FOLDS
from caretrail.sources.tables import InputFolder


def _load_scores(
    spark: SparkSession, input_dir: str, scores_path: str | None
) -> DataFrame:
    return (
        spark.read.parquet(scores_path)
        if scores_path
        else score_visits_by_age(InputFolder(spark, input_dir))
    )


def roc_curve(
    spark: SparkSession, input_dir: str, scores: str | None = None
) -> DataFrame:
    """Compute the exact ROC curve at every threshold."""
    return metrics.compute_roc_points(_load_scores(spark, input_dir, scores))


def precision_recall_curve(
    spark: SparkSession, input_dir: str, scores: str | None = None
) -> DataFrame:
    """Compute exact precision and recall at every threshold."""
    return metrics.compute_precision_recall_points(
        _load_scores(spark, input_dir, scores)
    )


def auc_by_group(
    spark: SparkSession,
    input_dir: str,
    scores: str | None = None,
    by: Sequence[str] = ("year", "care_site"),
) -> DataFrame:
    """Compute the exact area under the ROC curve overall, per visit year and per care site.

    For a custom `scores` table, `by` lists the integer columns to group by.
    """
    return metrics.compute_auc_by_dimension(_load_scores(spark, input_dir, scores), by)


def score_metrics(
    spark: SparkSession, input_dir: str, scores: str | None = None
) -> DataFrame:
    """Compute the error rate, log loss, average precision and area under the precision-recall curve."""
    return metrics.compute_score_metrics(_load_scores(spark, input_dir, scores)).drop(
        "negatives", "auc"
    )


def mean_roc_band(
    spark: SparkSession,
    input_dir: str,
    scores: str | None = None,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Average the per-fold ROC curves on a common grid, with a band of one standard deviation.

    If the scores have no `fold` column, folds are assigned as `person_id` modulo `folds`.
    """
    scores_df = _load_scores(spark, input_dir, scores)
    if "fold" not in scores_df.columns:
        scores_df = scores_df.withColumn("fold", F.pmod("person_id", F.lit(folds)))
    return metrics.compute_mean_roc(scores_df)


def approx_roc_curve(
    spark: SparkSession, input_dir: str, scores: str | None = None
) -> DataFrame:
    """Compute an approximate 99-point ROC curve and its AUC in a single pass, for very large inputs."""
    return metrics.compute_approx_roc(_load_scores(spark, input_dir, scores))
