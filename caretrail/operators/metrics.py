"""Binary classification curves and metrics for a DataFrame with a 0/1 `label` and a `score`, overall or per group.

Exact results are based on the counts from `compute_threshold_counts`, so tied scores share a threshold
and scores are never binned. Rows with a null label or score are ignored.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretrail.frames import create_local_df, quoted, quote_sql_string, union_all
from caretrail.functions.numbers import clip, array_literal
from caretrail.operators.ordering import with_running_totals

DECISION_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-15

_SKETCH_POINTS = 2000
_SKETCH_ACCURACY = 10_000

# Number of pairs in which a positive scores higher than a negative at this threshold. Ties count as half.
_CONCORDANT_PAIRS_SQL = "negatives * (true_positives - positives / 2)"
_LOG_LOSS_SQL = f"""-positives * ln(greatest(score, {MIN_PROBABILITY}))
                - negatives * ln(greatest(1 - score, {MIN_PROBABILITY}))"""


def _prepare_examples(
    scored_df: DataFrame, by: Sequence[str] = (), copies: str | None = None
) -> DataFrame:
    """Drop null labels and scores, and return each row's group, score and weighted `positives` and `negatives`."""
    weight_sql = f"bigint({quoted(copies)})" if copies else "1L"
    return scored_df.where("score IS NOT NULL AND label IS NOT NULL").selectExpr(
        *map(quoted, by),
        "double(score) AS score",
        f"IF(int(label) = 1, {weight_sql}, 0) AS positives",
        f"IF(int(label) = 1, 0, {weight_sql}) AS negatives",
    )


def _compute_cumulative_counts(
    examples_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    counts_df = examples_df.groupBy(*by, "score").agg(
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
        F.expr("1 AS _one"),
    )
    sum_cols = {
        "point": "_one",
        "true_positives": "positives",
        "false_positives": "negatives",
    }
    return with_running_totals(
        counts_df, [F.desc_nulls_first("score")], sum_cols, by
    ).drop("_one")


def compute_threshold_counts(
    scored_df: DataFrame, by: Sequence[str] = (), copies: str | None = None
) -> DataFrame:
    """Return one row per group and distinct score, numbered by `point` in descending score order.

    `positives` and `negatives` count the rows with exactly that score. `true_positives` and `false_positives`
    count the rows at or above it, and their `_total` columns hold the group totals. `copies` optionally
    names a column of integer frequency weights.
    """
    return _compute_cumulative_counts(_prepare_examples(scored_df, by, copies), by)


def _compute_curve_points(scored_df: DataFrame) -> DataFrame:
    """Return the threshold counts, preceded by a point 0 with a null threshold and no predicted positives."""
    origin_df = create_local_df(
        scored_df.sparkSession, [(0, 0)], "positives bigint, negatives bigint"
    )
    counts_df = _compute_cumulative_counts(
        union_all([_prepare_examples(scored_df), origin_df])
    )
    return counts_df.withColumn("point", F.expr("point - 1")).withColumnRenamed(
        "score", "threshold"
    )


def compute_roc_points(scored_df: DataFrame) -> DataFrame:
    """Return the ROC curve at every threshold. A rate is null if its class is absent."""
    return _compute_curve_points(scored_df).selectExpr(
        "point",
        "threshold",
        "true_positives",
        "false_positives",
        "try_divide(true_positives, true_positives_total) AS tpr",
        "try_divide(false_positives, false_positives_total) AS fpr",
    )


def compute_precision_recall_points(scored_df: DataFrame) -> DataFrame:
    """Return precision and recall at every threshold, starting from a precision of 1."""
    return _compute_curve_points(scored_df).selectExpr(
        "point",
        "threshold",
        "true_positives + false_positives AS flagged",
        "true_positives",
        "nvl(try_divide(true_positives, true_positives + false_positives), 1D) AS precision",
        "try_divide(true_positives, true_positives_total) AS recall",
    )


def compute_score_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), copies: str | None = None
) -> DataFrame:
    """Return `examples`, `positives`, `negatives` and five metrics per group. Undefined metrics are null.

    `auc` is the area under the ROC curve. `average_precision` weights each precision by the increase in
    recall, while `pr_area` uses the trapezoidal rule. `error_rate` treats scores above 0.5 as positive.
    """
    predicted_positives = "(true_positives + false_positives)"
    precision = f"(true_positives / {predicted_positives})"
    prev_precision = f"nvl(try_divide(true_positives - positives, {predicted_positives} - positives - negatives), 1D)"
    errors = f"IF(score > {DECISION_THRESHOLD}D, negatives, positives)"
    metric_exprs = {
        "examples": "nvl(sum(positives + negatives), 0)",
        "positives": "nvl(sum(positives), 0)",
        "negatives": "nvl(sum(negatives), 0)",
        "auc": f"try_divide(sum({_CONCORDANT_PAIRS_SQL}), double(sum(positives)) * sum(negatives))",
        "error_rate": f"try_divide(sum({errors}), sum(positives + negatives))",
        "log_loss": f"try_divide(sum({_LOG_LOSS_SQL}), sum(positives + negatives))",
        "average_precision": f"try_divide(sum(positives * {precision}), sum(positives))",
        "pr_area": f"try_divide(sum(positives * ({precision} + {prev_precision}) / 2), sum(positives))",
    }
    grouped = compute_threshold_counts(scored_df, by, copies).groupBy(*by)
    return grouped.agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()]
    )


def compute_auc(scored_df: DataFrame) -> float | None:
    return compute_score_metrics(scored_df).select("auc").first()[0]


def compute_auc_by_dimension(
    scored_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Return class counts and AUC overall (`all`) and per `group_value` of each integer `dimension` column."""
    entries = [
        "'all', bigint(NULL)",
        *[f"{quote_sql_string(name)}, bigint({quoted(name)})" for name in dimensions],
    ]
    stack_sql = (
        f"stack({len(entries)}, {', '.join(entries)}) AS (dimension, group_value)"
    )
    group_keys = ["dimension", "group_value"]
    metrics_df = compute_score_metrics(
        scored_df.selectExpr("label", "score", stack_sql), group_keys
    )
    return metrics_df.select(*group_keys, "positives", "negatives", "auc")


def compute_log_loss(
    scored_df: DataFrame, by: Sequence[str] = (), copies: str | None = None
) -> DataFrame:
    """Compute only the `log_loss` metric of `compute_score_metrics`, which avoids the sort."""
    mean_loss = F.expr(
        f"try_divide(sum({_LOG_LOSS_SQL}), sum(positives + negatives)) AS log_loss"
    )
    return _prepare_examples(scored_df, by, copies).groupBy(*by).agg(mean_loss)


def _interpolate_fold_rocs(
    scored_df: DataFrame, fold_col: str, last_point: int
) -> DataFrame:
    """Return each fold's `tpr` interpolated at false positive rates `point / last_point`, and its exact `auc`.

    The grid points covered by each curve segment are found with integer arithmetic, avoiding a join to a grid.
    """
    segments_df = compute_threshold_counts(scored_df, [fold_col]).where(
        "true_positives_total > 0 AND negatives > 0"
    )
    fp_start = "(false_positives - negatives)"
    fp_end = "false_positives"
    total_negatives = "false_positives_total"

    def ceil_to_grid_point(false_positives: str) -> str:
        return f"(({false_positives} * {last_point} + {total_negatives} - 1) div {total_negatives})"

    start_point = ceil_to_grid_point(fp_start)
    stop_point = f"IF({fp_end} = {total_negatives}, {last_point + 1}, {ceil_to_grid_point(fp_end)})"
    grid_points = f"posexplode_outer(IF({start_point} < {stop_point}, sequence({start_point}, {stop_point} - 1), NULL))"
    segment_fraction = f"(spanned * {total_negatives} - {fp_start} * {last_point}) / (negatives * {last_point})"
    interpolated_tpr = f"(true_positives - positives * (1 - {segment_fraction})) / true_positives_total"
    segment_area = f"{_CONCORDANT_PAIRS_SQL} / true_positives_total / {total_negatives}"

    # Segments that cover no grid point are grouped under a null point and contribute only to the AUC.
    return (
        segments_df.selectExpr("*", f"{grid_points} AS (nth, spanned)")
        .groupBy(fold_col, F.expr("int(spanned) AS point"))
        .agg(
            F.expr(
                f"max(CASE spanned WHEN 0 THEN 0D WHEN {last_point} THEN 1D ELSE {interpolated_tpr} END) AS tpr"
            ),
            F.expr(f"sum(IF(nvl(nth, 0) = 0, {segment_area}, 0)) AS area"),
        )
        .withColumn("auc", F.sum("area").over(Window.partitionBy(fold_col)))
        .where("point IS NOT NULL")
    )


def compute_mean_roc(
    scored_df: DataFrame, fold_col: str = "fold", num_points: int = 100
) -> DataFrame:
    """Average the folds' ROC curves at evenly spaced false positive rates, with a one standard deviation band.

    Folds that lack either class are skipped. At a vertical step the highest TPR is used, except at
    FPR 0, where the TPR is 0.
    """
    last_point = num_points - 1
    stats_df = (
        _interpolate_fold_rocs(scored_df, fold_col, last_point)
        .groupBy("point")
        .agg(
            F.avg("tpr").alias("mean_tpr"),
            F.stddev_pop("tpr").alias("std_tpr"),
            F.stddev_pop("auc").alias("std_auc"),
        )
    )
    mean_tpr = F.col("mean_tpr")
    std_tpr = F.col("std_tpr")
    trapezoid_weight = (
        F.when(F.col("point").isin(0, last_point), 0.5).otherwise(1.0) / last_point
    )
    return stats_df.select(
        "point",
        (F.col("point") / last_point).alias("fpr"),
        mean_tpr,
        std_tpr,
        clip(mean_tpr - std_tpr, 0.0, 1.0).alias("lower"),
        clip(mean_tpr + std_tpr, 0.0, 1.0).alias("upper"),
        F.sum(mean_tpr * trapezoid_weight).over(Window.partitionBy()).alias("mean_auc"),
        "std_auc",
    )


def compute_approx_roc(scored_df: DataFrame, num_steps: int = 100) -> DataFrame:
    """Approximate the ROC curve at FPR intervals of `1 / num_steps`, and its AUC, in one pass with no sort.

    The curve is computed from 2,000 evenly spaced quantiles per class, taken from a mergeable sketch.
    Rates and AUC are accurate to within 0.001. The result is empty if either class is absent.
    """
    probabilities = array_literal(
        [(index + 0.5) / _SKETCH_POINTS for index in range(_SKETCH_POINTS)]
    )
    by_class = _prepare_examples(scored_df).groupBy("positives")
    sketches = by_class.agg(
        F.count("*"), F.percentile_approx("score", probabilities, _SKETCH_ACCURACY)
    ).collect()
    points = []
    if len(sketches) == 2:
        _, (negatives, positives), quantiles = zip(*sorted(sketches))
        thresholds = np.unique(quantiles)[::-1]
        fpr, tpr = (
            np.r_[0, 1 - np.searchsorted(scores, thresholds) / _SKETCH_POINTS]
            for scores in quantiles
        )
        auc = np.trapezoid(tpr, fpr)
        points = [
            (
                point,
                point / num_steps,
                np.interp(point / num_steps, fpr, tpr),
                auc,
                positives,
                negatives,
            )
            for point in range(1, num_steps)
        ]
    schema = "point int, fpr double, tpr double, auc double, positives bigint, negatives bigint"
    return create_local_df(scored_df.sparkSession, points, schema)
