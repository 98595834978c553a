"""Cached blocks of binned, labelled feature vectors, for algorithms that make many passes over the same rows.

Converting DataFrame rows to vectors costs far more than the tree computation itself, so rows are read only once.
Each block is an inverted index from bin to rows. Most values are zero, and zeros are not stored.
"""

import pickle
import sys
from collections.abc import Iterator, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value, since the package may not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Row indices within a block fit in 16 bits.
ROWS_PER_BLOCK = 1 << 15

# A leaf value, or a split `(start_bin, end_bin, in_range, out_of_range)`.
# Rows in bins [start_bin, end_bin) follow the `in_range` branch.
Route = float | tuple


def _pairs(columns: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Encode (column, value) pairs as complex numbers, which NumPy sorts and searches lexicographically."""
    pairs = np.empty(len(columns), complex)
    pairs.real, pairs.imag = columns, values
    return pairs


class Bins:
    """Consecutively indexed bins for all columns. Each bin's upper bound is a threshold of its column, or infinity."""

    def __init__(
        self, num_columns: int, columns: Sequence[int], thresholds: Sequence[float]
    ):
        all_columns = np.arange(num_columns)
        self._ends = np.union1d(
            _pairs(columns, thresholds), _pairs(all_columns, np.inf)
        )
        self.column, self.cut = self._ends.real.astype(int), self._ends.imag
        self.starts = np.searchsorted(self.column, np.arange(num_columns + 1))
        self.of_zero = self.find(all_columns, 0.0)

    def __len__(self) -> int:
        return len(self._ends)

    def find(self, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._ends, _pairs(columns, values))

    def route(
        self, tree: list[dict], value_field: str = "step", node_id: int = 0
    ) -> Route:
        """Convert a node table to a `Route` with `value_field` as leaf value. All thresholds must be bin boundaries."""
        node = tree[node_id]
        if node["left"] < 0:
            return node[value_field]
        left, right = (
            self.route(tree, value_field, node[side]) for side in ("left", "right")
        )
        column = node["feature"]
        first_right_bin = int(self.find([column], node["threshold"])[0]) + 1
        if self.of_zero[column] < first_right_bin:
            return first_right_bin, int(self.starts[column + 1]), right, left
        return int(self.starts[column]), first_right_bin, left, right


def get_nonzero_entries(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of the nonzero entries in unwrapped MLlib vectors."""
    lengths = vectors.field("values").value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    values = vectors.field("values").flatten().to_numpy()
    # Dense vectors have no indices, so a value's position is its column index.
    columns = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
    columns[(vectors.field("type").to_numpy() == 0)[rows]] = (
        vectors.field("indices").flatten().to_numpy()
    )
    is_nonzero = values != 0
    return rows[is_nonzero], columns[is_nonzero], values[is_nonzero]


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) >= ROWS_PER_BLOCK:
            yield buffer[:ROWS_PER_BLOCK]
            buffer = buffer[ROWS_PER_BLOCK:]
    if buffer:
        yield buffer


def _build_block(
    vectors: pa.StructArray, bins: Bins, **extra_arrays: np.ndarray
) -> SimpleNamespace:
    rows, columns, values = get_nonzero_entries(vectors)
    bin_ids = bins.find(columns, values).astype(np.min_scalar_type(len(bins)))
    return SimpleNamespace(
        size=len(vectors),
        rows=rows[np.argsort(bin_ids, kind="stable")].astype(
            np.min_scalar_type(len(vectors))
        ),
        offsets=np.r_[0, np.cumsum(np.bincount(bin_ids, minlength=len(bins)))],
        **extra_arrays,
    )


def build_binned_blocks(vectors: DataFrame, bins: Bins) -> RDD:
    """Build blocks where `rows[offsets[n] : offsets[n + 1]]` are the rows in bin n. Other columns become arrays."""
    passthrough_cols = vectors.drop("features").columns

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(batches):
            arrays = {name: table[name].to_numpy() for name in passthrough_cols}
            block = _build_block(table["features"].combine_chunks(), bins, **arrays)
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    blocks_df = vectors.withColumn("features", F.unwrap_udt("features")).mapInArrow(
        serialize_blocks, "block binary"
    )
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def get_bin_entries(
    block: SimpleNamespace, mask: np.ndarray, bin_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows selected by `mask`, ordered by bin, and the count per bin. `bin_ids` must be ascending."""
    starts = block.offsets[bin_ids]
    ends = block.offsets[bin_ids + 1]
    gaps = starts[1:] != ends[:-1]
    runs = zip(starts[np.r_[True, gaps]].tolist(), ends[np.r_[gaps, True]].tolist())
    rows = np.concatenate([block.rows[start:end] for start, end in runs], dtype=np.intp)
    selected = np.flatnonzero(mask.take(rows))
    return rows.take(selected), np.diff(
        np.searchsorted(selected, np.cumsum(ends - starts)), prepend=0
    )


def predict_leaf_values(block: SimpleNamespace, route: Route) -> np.ndarray:
    """Return the predicted leaf value for each row in a block."""
    values = []
    leaf_ids = np.zeros(block.size, np.uint8)
    stack = [(route, np.ones(block.size, bool))]
    while stack:
        node, node_mask = stack.pop()
        if isinstance(node, tuple):
            start_bin, end_bin, in_range, out_of_range = node
            range_mask = np.zeros(block.size, bool)
            range_mask[
                block.rows[block.offsets[start_bin] : block.offsets[end_bin]].astype(
                    np.intp
                )
            ] = True
            stack += [
                (in_range, node_mask & range_mask),
                (out_of_range, node_mask & ~range_mask),
            ]
        else:
            # Keep leaf indices as uint8, widening only when they no longer fit.
            leaf_ids = leaf_ids + node_mask.view(np.uint8) * np.min_scalar_type(
                len(values)
            ).type(len(values))
            values.append(node)
    return np.take(values, leaf_ids)


def predict_log_odds(trees: Sequence[list[dict]], num_trees: Column) -> Column:
    """Compute the log-odds from `features` using the first `num_trees` trees, given as node tables."""
    splits = [node for tree in trees for node in tree if node["left"] >= 0]
    columns, thresholds = (
        [node[name] for node in splits] for name in ("feature", "threshold")
    )
    bins = Bins(max(columns, default=0) + 1, columns, thresholds)
    routes = [bins.route(tree) for tree in trees]

    @F.arrow_udf("double")
    def sum_leaf_values(vectors: pa.Array, counts: pa.Array) -> pa.Array:
        block = _build_block(vectors, bins)
        tree_limits = counts.to_numpy()
        log_odds = np.zeros(len(counts))
        for tree_index, route in enumerate(routes[: tree_limits.max(initial=0)]):
            np.add(
                log_odds,
                predict_leaf_values(block, route),
                out=log_odds,
                where=tree_index < tree_limits,
            )
        return pa.array(log_odds)

    return sum_leaf_values(F.unwrap_udt("features"), num_trees)


def predict_scores_by_round(blocks: RDD, routes: Sequence[Route]) -> RDD:
    """Return `((tree, held_out), labels, scores)` per block after each boosting round, starting from its `log_odds`."""

    def score_block(block: SimpleNamespace) -> Iterator[tuple]:
        splits = {
            split: np.flatnonzero(block.held_out == split) for split in (False, True)
        }
        labels = {split: block.label[rows] for split, rows in splits.items()}
        log_odds = block.log_odds
        for index, route in enumerate(routes):
            log_odds = log_odds + predict_leaf_values(block, route)
            scores = 1 / (1 + np.exp(-log_odds))
            yield from (
                ((index, split), labels[split], scores[rows])
                for split, rows in splits.items()
                if len(rows)
            )

    return blocks.flatMap(score_block)
