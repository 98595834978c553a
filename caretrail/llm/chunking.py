"""Content-defined chunking of text at word boundaries, using a gear rolling hash."""

from dataclasses import dataclass

import numpy as np

from caretrail.llm.ragged import RaggedArray, lengths_to_offsets
from caretrail.llm.words import WHITESPACE, Words, random_uint64, split_words

GEAR_TABLE = (random_uint64(256, seed=0) >> 32).astype(np.uint32)

# A 32-bit gear hash depends only on the last 32 bytes, which cover at most 16 words.
GEAR_WINDOW_BYTES = 32
GEAR_WINDOW_WORDS = GEAR_WINDOW_BYTES // 2

# Number of preceding words included in a chunk's digest, so that one- or two-word chunks are still distinctive.
LEAD_WORDS = 4


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = 2 * hash + GEAR_TABLE[byte]` at every byte, vectorized by doubling the window each pass."""
    hashes, span = GEAR_TABLE.take(data), 1
    while span < GEAR_WINDOW_BYTES:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes


def _compute_word_end_hashes(texts: RaggedArray, words: Words) -> np.ndarray:
    """Compute the gear hash at the end of each word, collapsing each run of whitespace to a single space."""
    is_whitespace = WHITESPACE.take(texts.values)
    keep_mask = ~is_whitespace
    keep_mask[1:] |= ~is_whitespace[:-1]
    hashes = compute_gear_hashes(
        np.where(is_whitespace, np.uint8(ord(" ")), texts.values)[keep_mask]
    )
    offsets = lengths_to_offsets(keep_mask)
    prefix_lengths = (
        offsets[words.ends]
        - offsets[words.starts[np.repeat(words.hashes.starts, words.hashes.lengths)]]
    )
    # Near the start of a text the hash window overlaps the previous text, which must not affect chunk boundaries.
    return np.where(
        prefix_lengths >= GEAR_WINDOW_BYTES,
        hashes[offsets[words.ends] - 1],
        np.uint32(0xFFFFFFFF),
    )


def _sliding_argmin(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each position, return the index of the minimum in the `span` hashes starting there (the first on ties)."""
    packed_minima = hashes.astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    window_size = 1
    while window_size < span:
        step = min(window_size, span - window_size)
        packed_minima[:-step] = np.minimum(packed_minima[:-step], packed_minima[step:])
        window_size += step
    return (packed_minima & 0xFFFFFFFF).astype(np.int64)


@dataclass(frozen=True)
class Chunks:
    """Chunks for a batch of texts. Chunk `i` spans words `opens[i]` (exclusive) to `closes[i]` (inclusive)."""

    words: Words
    digests: RaggedArray
    opens: np.ndarray
    closes: np.ndarray
    next_cut: np.ndarray


@dataclass(frozen=True)
class Chunker:
    """Splits texts so that all copies of a passage of `passage_words` words share at least one complete chunk.

    A boundary is placed after each word whose gear hash is the minimum in some window of `span` words
    (winnowing). Unlike a bitmask test on the hash, this bounds the chunk length without making boundaries
    depend on where the text starts, so an insertion only shifts nearby boundaries.
    """

    passage_words: int

    def __post_init__(self):
        if self.span < 2:
            raise ValueError(
                f"passages must have at least {GEAR_WINDOW_WORDS + 4} words"
            )

    @property
    def span(self) -> int:
        """Window size in words, chosen so two windows fit in a passage after the rolling hash's warm-up."""
        return (self.passage_words - GEAR_WINDOW_WORDS) // 2

    def cut(self, texts: RaggedArray) -> Chunks:
        words = split_words(texts)
        next_cut = _sliding_argmin(_compute_word_end_hashes(texts, words), self.span)
        is_cut = np.zeros(len(next_cut), bool)
        is_cut[next_cut[words.windows(self.span).values]] = True
        cuts = np.flatnonzero(is_cut)
        rows = np.searchsorted(words.hashes.offsets, cuts, "right") - 1
        is_same_text = rows[1:] == rows[:-1]
        opens = cuts[:-1][is_same_text]
        closes = cuts[1:][is_same_text]
        digest_starts = np.maximum(
            opens + 1 - LEAD_WORDS, words.hashes.offsets[rows[1:][is_same_text]]
        )
        digests = words.run_hashes(digest_starts, closes + 1).view(np.int64)
        return Chunks(
            words,
            RaggedArray(digests, np.searchsorted(opens, words.hashes.offsets)),
            opens,
            closes,
            next_cut,
        )

    def inner_chunks(
        self, chunks: Chunks, passage_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given each passage's first word index, return the non-empty range of chunks shared by all its copies."""
        first_cut = chunks.next_cut[passage_starts + GEAR_WINDOW_WORDS]
        last_cut = chunks.next_cut[passage_starts + self.passage_words - self.span]
        return np.searchsorted(chunks.opens, first_cut), np.searchsorted(
            chunks.opens, last_cut
        )

    def surroundings(self, chunks: Chunks) -> tuple[np.ndarray, np.ndarray]:
        """For each chunk, return the byte range covering every passage that has it as an inner chunk."""
        words = chunks.words
        rows = chunks.digests.row_numbers()
        start = np.maximum(
            chunks.closes + 1 - self.passage_words, words.hashes.offsets[rows]
        )
        stop = np.minimum(
            chunks.opens - GEAR_WINDOW_WORDS + self.passage_words,
            words.hashes.offsets[rows + 1],
        )
        return words.starts[start], words.ends[stop - 1]
