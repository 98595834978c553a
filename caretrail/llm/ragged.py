"""Ragged arrays stored as flat values and offsets, for vectorized processing of many texts in one task."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find(sorted_values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's insertion index in a sorted array, and a mask of the keys that are present."""
    indices = np.searchsorted(sorted_values, keys)
    if not len(sorted_values):
        return indices, np.zeros(len(keys), bool)
    return indices, sorted_values.take(indices, mode="clip") == keys


def find_all_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of all occurrences of the keys in a sorted array."""
    starts = np.searchsorted(sorted_values, keys)
    return concat_ranges(starts, np.searchsorted(sorted_values, keys, "right") - starts)


@dataclass(frozen=True)
class RaggedArray:
    """Array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, column: pa.Array) -> Self:
        """Build a ragged array from the bytes of a string or binary column. Nulls become empty rows."""
        texts = column.cast(pa.large_binary())
        texts = texts.fill_null(b"") if texts.null_count else texts
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> Self:
        """Build a ragged array from a numeric list column. Nulls become empty rows."""
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self):
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> Self:
        return RaggedArray(values, self.offsets)

    def take(self, rows: np.ndarray) -> Self:
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `data`, which must be aligned with `values`."""
        is_nonempty = self.lengths > 0
        totals = np.zeros((len(self), *data.shape[1:]))
        totals[is_nonempty] = np.add.reduceat(
            data, self.starts[is_nonempty], dtype=np.float64
        )
        return totals

    def distinct(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.starts] = True
        return sorted_rows.where(is_first[:-1])
