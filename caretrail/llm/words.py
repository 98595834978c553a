"""Compute 64-bit hashes of the words and word shingles in UTF-8 texts."""

import string
from dataclasses import dataclass

import numpy as np

from caretrail.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_GOLDEN_GAMMA_INVERSE = pow(_GOLDEN_GAMMA, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def build_byte_mask(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


WHITESPACE = build_byte_mask(string.whitespace)
WHITESPACE_OR_PUNCTUATION = build_byte_mask(string.whitespace + string.punctuation)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit values that are reproducible across machines and NumPy versions."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA + seed)


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    return texts.with_values(np.frombuffer(texts.values.tobytes().lower(), np.uint8))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans in 8-byte chunks, mixing in each chunk's distance from the end of its span."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    chunk_counts = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    chunk_starts = np.repeat(starts - 8 * offsets[:-1], chunk_counts) + 8 * np.arange(
        offsets[-1]
    )
    remaining_bytes = np.repeat(ends, chunk_counts) - chunk_starts
    chunks = uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return np.add.reduceat(
        mix64(chunks + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA), offsets[:-1]
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts: one row of hashes per text, and each word's byte offsets in the batch."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    def run_hashes(self, run_starts: np.ndarray, run_stops: np.ndarray) -> np.ndarray:
        """Hash runs of consecutive words. Identical runs have the same hash regardless of position."""
        num_words = len(self.starts)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.hashes.values
            * np.cumprod(np.full(num_words, _GOLDEN_GAMMA, np.uint64)),
            out=prefix_sums[1:],
        )
        return mix64(
            (prefix_sums[run_stops] - prefix_sums[run_starts])
            * np.cumprod(np.full(num_words, _GOLDEN_GAMMA_INVERSE, np.uint64))[
                run_starts
            ]
        )

    def windows(self, width: int) -> RaggedArray:
        """Return, for each text, the index of the first word of every sliding window of `width` words."""
        counts = np.maximum(self.hashes.lengths - width + 1, 0)
        return RaggedArray(
            concat_ranges(self.hashes.starts, counts), lengths_to_offsets(counts)
        )

    def shingles(self, width: int) -> RaggedArray:
        """Return each text's `width`-word shingle hashes in order. A shorter, non-empty text yields one shingle."""
        lengths = self.hashes.lengths
        counts = np.maximum(lengths - width + 1, lengths > 0)
        run_starts = concat_ranges(self.hashes.starts, counts)
        run_stops = run_starts + np.repeat(np.minimum(lengths, width), counts)
        return RaggedArray(
            self.run_hashes(run_starts, run_stops), lengths_to_offsets(counts)
        )


def split_words(texts: RaggedArray, separators: np.ndarray = WHITESPACE) -> Words:
    """Split texts into words, defined as maximal runs of bytes that are not `separators`."""
    is_word_byte = (~separators).take(texts.values)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    hashes = _hash_spans(texts.values, starts, ends)
    return Words(
        RaggedArray(hashes, np.searchsorted(starts, texts.offsets)), starts, ends
    )
