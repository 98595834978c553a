"""Feature extraction for the quality classifier: text statistics, hashed metadata and a hashed bag of words."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from caretrail.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from caretrail.llm.words import (
    WHITESPACE_OR_PUNCTUATION,
    Words,
    build_byte_mask,
    lower_ascii,
    split_words,
)

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "blanks": " \t",
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "separators": "|/\\_=~",
    "brackets": "()[]{}<>",
    "symbols": "#$%&*+@^",
}
# Class 0 covers all remaining bytes, mostly lowercase letters.
_BYTE_TO_CLASS = sum(
    class_id * build_byte_mask(chars)
    for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
)

TEXT_STATISTICS = (
    *_CHARACTER_CLASSES,
    "word_length",
    "stutter",
    "repeated_words",
    "repeated_phrases",
    "brevity",
)
# Each statistic lies in [0, 1] and is interpolated between its two nearest knots, so its effect can be nonlinear.
NUM_KNOTS = 6
METADATA_BUCKETS = 1 << 10
WORD_BUCKETS = 1 << 15

METADATA_OFFSET = len(TEXT_STATISTICS) * NUM_KNOTS
WORD_OFFSET = METADATA_OFFSET + METADATA_BUCKETS
NUM_FEATURES = WORD_OFFSET + WORD_BUCKETS


@dataclass(frozen=True)
class SparseRows:
    """Sparse feature matrix holding the feature indices and values of each document."""

    features: RaggedArray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Self:
        return SparseRows(
            self.features.take(rows),
            self.features.with_values(self.values).take(rows).values,
        )


def _compute_text_statistics(texts: RaggedArray, words: Words) -> np.ndarray:
    """Return one row of `TEXT_STATISTICS` per text. For an empty text, all are 0 except brevity."""
    num_classes = len(_CHARACTER_CLASSES) + 1
    flat_indices = texts.row_numbers() * num_classes + _BYTE_TO_CLASS.take(texts.values)
    counts = np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )

    def normalize_by_length(totals: np.ndarray, rows: RaggedArray) -> np.ndarray:
        return totals / np.maximum(rows.lengths, 1)

    hashes, trigrams = words.hashes, words.shingles(3)
    bigram_starts = words.windows(2)
    adjacent_repeats = bigram_starts.sums(
        hashes.values[bigram_starts.values] == hashes.values[bigram_starts.values + 1]
    )
    return np.column_stack(
        [
            np.sqrt(normalize_by_length(counts[:, 1:].T, texts).T),
            np.minimum(
                normalize_by_length(hashes.sums(words.ends - words.starts), hashes)
                / 16,
                1,
            ),
            normalize_by_length(adjacent_repeats, bigram_starts),
            normalize_by_length(hashes.lengths - hashes.distinct().lengths, hashes),
            normalize_by_length(
                trigrams.lengths - trigrams.distinct().lengths, trigrams
            ),
            1 / np.sqrt(1 + hashes.lengths),
        ]
    )


def extract_features(batch: pa.RecordBatch) -> SparseRows:
    """Extract sparse features from `text` and `metadata`, a list of hashes with the same length in every row."""
    texts = RaggedArray.of_texts(batch["text"])
    words = split_words(lower_ascii(texts), WHITESPACE_OR_PUNCTUATION)

    scaled_stats = _compute_text_statistics(texts, words) * (NUM_KNOTS - 1)
    lower_knots = np.minimum(scaled_stats.astype(np.int64), NUM_KNOTS - 2)
    knot_indices = lower_knots + NUM_KNOTS * np.arange(len(TEXT_STATISTICS))
    metadata_buckets = (
        RaggedArray.of_lists(batch["metadata"]).values.reshape(len(texts), -1)
        % METADATA_BUCKETS
    )
    fixed_indices = np.hstack(
        [knot_indices, knot_indices + 1, METADATA_OFFSET + metadata_buckets]
    )
    fixed_values = np.hstack(
        [
            lower_knots + 1 - scaled_stats,
            scaled_stats - lower_knots,
            np.ones(metadata_buckets.shape),
        ]
    )

    word_buckets = (words.hashes.values % WORD_BUCKETS).astype(np.int64)
    flat_indices, counts = np.unique(
        words.hashes.row_numbers() * WORD_BUCKETS + word_buckets, return_counts=True
    )
    rows, word_buckets = np.divmod(flat_indices, WORD_BUCKETS)

    offsets = lengths_to_offsets(
        fixed_indices.shape[1] + np.bincount(rows, minlength=len(texts))
    )
    is_fixed = np.zeros(offsets[-1], bool)
    is_fixed[
        concat_ranges(offsets[:-1], np.full(len(texts), fixed_indices.shape[1]))
    ] = True
    features = np.empty(offsets[-1], np.int32)
    values = np.empty(offsets[-1], np.float32)
    features[is_fixed], values[is_fixed] = fixed_indices.ravel(), fixed_values.ravel()
    # Word features have unit L2 norm regardless of text length.
    features[~is_fixed], values[~is_fixed] = WORD_OFFSET + word_buckets, np.sqrt(
        counts / words.hashes.lengths[rows]
    )
    return SparseRows(RaggedArray(features, offsets), values)
