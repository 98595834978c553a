"""Rank predictors by alternating conditional expectations (ACE; Breiman and Friedman, 1985).

ACE finds zero-mean transformations of the label and of each predictor such that the sum of the
transformed predictors best approximates the transformed label. A binary label has only one
standardized transformation, so the problem reduces to backfitting: iteratively set each predictor's
transformation to the conditional expectation of the partial residual, given that predictor.

A transformation has one effect per cell, where a cell is a quantile bin of a numeric feature, a
category, or the presence of an indicator. Updating predictors one at a time would take one table scan
for each of thousands of predictors. Instead, a single pass computes the conditional expectations of
all cells, and the conjugate gradient method combines these updates to reach the same fixed point.
"""

import logging
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.features.layout import FeatureLayout
from caretrail.frames import create_local_df
from caretrail.functions.numbers import array_literal
from caretrail.models.training import ClassCounts
from caretrail.operators.ordering import with_position
from caretrail.sources.workspace import staged

logger = logging.getLogger(__name__)

NUM_BINS = 16
TOLERANCE = 1e-4
# A fit that has not converged after this many passes indicates a problem and raises an error.
MAX_PASSES = 1000

# Shrink each cell's expectation toward 0 with this many pseudo-observations, so rare codes don't overfit.
PRIOR_ROWS = 30


@dataclass(frozen=True)
class _CellTable:
    """Examples encoded as `(label, cells)` rows. `owners` maps each cell to the index of its predictor."""

    rows: DataFrame
    row_count: int
    owners: np.ndarray

    def sums(self, value: Column) -> np.ndarray:
        """Sum `value` over the rows in each cell."""
        cells = self.rows.withColumn("value", value).selectExpr(
            "explode(cells) AS cell", "value"
        )
        totals = cells.groupBy("cell").sum("value").toArrow()
        return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(self.owners))

    @cached_property
    def sizes(self) -> np.ndarray:
        return self.sums(F.lit(1))

    def explained(self, effects: np.ndarray) -> np.ndarray:
        """Sum the mean-centered predictions in each cell, where a row's prediction is the sum of its effects."""
        effect_lookup = array_literal(effects.tolist())
        sums = self.sums(
            F.aggregate(
                "cells", F.lit(0.0), lambda acc, cell: acc + effect_lookup[cell]
            )
        )
        return sums - self.sizes * (self.sizes @ effects) / self.row_count

    def per_predictor(self, cell_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, cell_values)


def _bin_index(value: Column, edges: list[float]) -> Column:
    return F.array_size(F.filter(array_literal(edges), lambda edge: edge < value))


def _build_cell_table(
    examples: DataFrame, row_count: int, layout: FeatureLayout
) -> _CellTable:
    scalars = layout.scalar_values(examples)
    probabilities = array_literal([index / NUM_BINS for index in range(1, NUM_BINS)])
    quantile_exprs = [
        F.percentile_approx(value, probabilities)
        for value in scalars[: len(layout.numeric)]
    ]
    quantiles = examples.agg(*quantile_exprs).first() if quantile_exprs else []
    category_codes = [range(len(levels)) for levels in layout.categories.values()]

    cell_predictors, cells = [], []
    for predictor_index, (value, cut_points) in enumerate(
        zip(scalars, [*quantiles, *category_codes], strict=True)
    ):
        edges = sorted(set(cut_points or []))
        cells.append(_bin_index(value, edges) + len(cell_predictors))
        cell_predictors += [predictor_index] * (len(edges) + 1)
    indicator_cells = F.transform(
        "_present", lambda index: index + len(cell_predictors)
    )
    cell_predictors += range(len(scalars), len(layout.names))

    indexed = layout.with_indicator_indices(examples, "_present")
    rows = indexed.select(
        "label", F.concat(F.array(*cells), indicator_cells).alias("cells")
    )
    return _CellTable(staged(rows), row_count, np.array(cell_predictors))


def _backfit(table: _CellTable, target: np.ndarray) -> np.ndarray:
    """Solve for the cell effects at the backfitting fixed point, using preconditioned conjugate gradients."""
    effects = np.zeros_like(target)
    residual = target.copy()
    direction = residual / (table.sizes + PRIOR_ROWS)
    sq_norm = initial_sq_norm = residual @ direction
    for num_passes in range(MAX_PASSES + 1):
        if sq_norm <= TOLERANCE * initial_sq_norm:
            logger.info(
                "converged after %d passes, from a residual of %g to %g",
                num_passes,
                initial_sq_norm,
                sq_norm,
            )
            return effects
        matvec = table.explained(direction) + PRIOR_ROWS * direction
        step_size = sq_norm / (direction @ matvec)
        effects += step_size * direction
        residual -= step_size * matvec
        preconditioned_residual = residual / (table.sizes + PRIOR_ROWS)
        sq_norm, prev_sq_norm = residual @ preconditioned_residual, sq_norm
        direction = preconditioned_residual + sq_norm / prev_sq_norm * direction
    raise ArithmeticError(
        f"no convergence in {MAX_PASSES} passes: {sq_norm / initial_sq_norm:g} of the residual is left"
    )


def _compute_strengths(table: _CellTable, effects: np.ndarray) -> np.ndarray:
    proportions = table.sizes / table.row_count
    variances = (
        table.per_predictor(proportions * effects**2)
        - table.per_predictor(proportions * effects) ** 2
    )
    return np.sqrt(np.maximum(variances, 0))


def _compute_maximal_correlations(table: _CellTable, target: np.ndarray) -> np.ndarray:
    sum_of_squares = table.per_predictor(target**2 / np.maximum(table.sizes, 1))
    # Rows without an indicator form one implicit cell, whose target sum is the negative of the other rows' sum.
    absent_counts = np.maximum(table.row_count - table.per_predictor(table.sizes), 1)
    return np.sqrt(
        (sum_of_squares + table.per_predictor(target) ** 2 / absent_counts)
        / table.row_count
    )


def rank_by_ace(examples: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Return `(position, feature, strength, maximal_correlation)` for every predictor, strongest first.

    `strength` is the standard deviation of the predictor's transformation in the joint fit.
    `maximal_correlation` is the correlation that ACE achieves with that predictor alone.
    """
    counts = ClassCounts.of(examples)
    table = _build_cell_table(examples, max(counts.rows, 1), layout)
    positive_rate = counts.positives / table.row_count
    target = table.sums(
        (F.col("label") - positive_rate)
        / ((positive_rate * (1 - positive_rate)) ** 0.5 or 1)
    ).astype(float)
    metrics = _compute_strengths(
        table, _backfit(table, target)
    ), _compute_maximal_correlations(table, target)
    schema = "feature string, strength double, maximal_correlation double"
    ranking = create_local_df(
        examples.sparkSession, list(zip(layout.names, *metrics, strict=True)), schema
    )
    return with_position(ranking, [F.desc("strength"), "feature"])
