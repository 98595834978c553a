"""Batch tokenization that splits texts into pieces (usually words) and encodes each distinct piece once."""

import os
import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from caretrail.llm.ragged import RaggedArray
from caretrail.llm.words import build_byte_mask

# Each distinct piece is looked up once per slice, so large slices amortize the lookups.
SLICE_BYTES = 4 << 20
MAX_CACHE_BYTES = 160 << 20
MAX_DEFINITION_BYTES = 64 << 20

# Python memory overhead per cache entry, excluding the piece's bytes and token ids.
_CACHE_ENTRY_BYTES = 130

_BREAKS, _MARKS, _LETTERS = (
    build_byte_mask(" \n"),
    build_byte_mask(".,;:!?#$%&*"),
    build_byte_mask(string.ascii_letters),
)
_PROBE_TEXT = (
    "It's 12 o'clock,  isn't it?\nTrès bien.\n\nCafé! \n (x) 3.5 4\t- a*b;\nend "
)


def split_pieces(texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts at positions where a word-based tokenizer always starts a new token, regardless of context.

    Splits occur before a run of whitespace, between a letter and a punctuation mark, and between a single newline
    and a letter. Returns all pieces and the offset of each text's first piece.
    """
    data = texts.values

    def lookbehind(positions: np.ndarray, distance: int) -> np.ndarray:
        return data.take(positions - distance, mode="clip")

    def follows_letter(positions: np.ndarray) -> np.ndarray:
        # UTF-8 characters with lead byte C3 are letters, except for the multiplication and division signs.
        prev_byte = lookbehind(positions, 1)
        return _LETTERS[prev_byte] | (
            (lookbehind(positions, 2) == 0xC3)
            & (prev_byte != 0x97)
            & (prev_byte != 0xB7)
        )

    positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate((_BREAKS | _MARKS).tobytes()), bool)
    )
    is_whitespace = _BREAKS[data[positions]]
    whitespace, punctuation = positions[is_whitespace], positions[~is_whitespace]
    prev1, prev2, prev3 = (lookbehind(whitespace, distance) for distance in (1, 2, 3))
    # Non-ASCII whitespace is either two bytes with lead byte C2, or three bytes with lead byte E1 to E3.
    maybe_unicode_space = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    whitespace = whitespace[(prev1 > ord(" ")) & ~maybe_unicode_space]
    line_starts = whitespace[data[whitespace] == ord("\n")] + 1

    is_boundary = np.zeros(len(data) + 1, bool)
    for boundaries in (
        texts.offsets,
        whitespace,
        punctuation[follows_letter(punctuation)],
        line_starts[_LETTERS[lookbehind(line_starts, 0)]],
    ):
        is_boundary[boundaries] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(data, boundaries).as_binary(), np.searchsorted(
        boundaries, texts.offsets
    )


class CachedPieceEncoder:
    """Encodes texts piece by piece with `encode_pieces`, caching up to `max_bytes` of results."""

    def __init__(
        self, encode_pieces: Callable[[list[str]], Iterable[list[int]]], max_bytes: int
    ):
        self._encode_pieces = encode_pieces
        self.max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._weight = 0

    def encode(self, column: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Nulls are treated as empty, and invalid UTF-8 is decoded as U+FFFD."""
        pieces, text_offsets = split_pieces(RaggedArray.of_texts(column))
        dict_array = pieces.dictionary_encode()
        distinct_pieces = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encodings = list(map(self._known.get, distinct_pieces))
        cache_misses = [
            idx for idx, encoding in enumerate(encodings) if encoding is None
        ]
        for idx, ids in zip(
            cache_misses,
            self._encode_pieces(
                [distinct_pieces[i].decode(errors="replace") for i in cache_misses]
            ),
        ):
            encodings[idx] = self._known[distinct_pieces[idx]] = array(
                "i", ids
            ).tobytes()
            self._weight += (
                _CACHE_ENTRY_BYTES + len(distinct_pieces[idx]) + 4 * len(ids)
            )
        if self._weight > self.max_bytes:
            self._forget_newest()

        packed = RaggedArray.of_texts(
            pa.array(encodings, pa.binary()).take(dict_array.indices)
        )
        return RaggedArray(
            packed.values.view(np.int32), packed.offsets[text_offsets] // 4
        )

    def _forget_newest(self) -> None:
        """Evict the newest cache entries (LIFO), since frequent pieces tend to be cached first."""
        while self._weight > self.max_bytes * 3 // 4:
            piece, encoding = self._known.popitem()
            self._weight -= _CACHE_ENTRY_BYTES + len(piece) + len(encoding)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def build_cached_encoder(definition: str) -> CachedPieceEncoder:
    """Build a cached encoder that uses the `tokenizers` library and adds no special tokens."""
    # Each task has one core, so the library's own threads would only cause contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = load_tokenizer(definition)

    def encode(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    newline_ids = encode("\n")

    def encode_words(words: Iterable[str]) -> Iterator[list[int]]:
        """Encode words in newline-joined batches to amortize the per-call overhead."""
        for batch in batched(words, 256):
            ids = encode("\n".join(batch)) + newline_ids
            start = 0
            for _ in batch:
                stop = ids.index(newline_ids[0], start)
                yield ids[start:stop]
                start = stop + 1

    def encode_pieces(pieces: list[str]) -> Iterator[list[int]]:
        word_mask = [
            len(newline_ids) == 1 and piece.removeprefix(" ").isalpha()
            for piece in pieces
        ]
        encoded_words = encode_words(compress(pieces, word_mask))
        return (
            next(encoded_words) if is_word else encode(piece)
            for piece, is_word in zip(pieces, word_mask)
        )

    return CachedPieceEncoder(encode_pieces, MAX_CACHE_BYTES)


def read_tokenizer_definition(path: str) -> str:
    """Read and validate a `tokenizers` JSON file. A bare file name is resolved against `TOKENIZER_DIR`.

    Raises `ValueError` if the file is too large to ship to every task, or if tokens span piece boundaries.
    """
    file = (
        Path(path)
        if os.path.dirname(path)
        else Path(os.environ.get("TOKENIZER_DIR", ""), path)
    )
    if file.stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{file} has more than {MAX_DEFINITION_BYTES} bytes")
    definition = file.read_text("utf-8")
    tokenizer = load_tokenizer(definition)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " a ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
    piecewise_ids = (
        build_cached_encoder(definition).encode(pa.array([probe]))[0].tolist()
    )
    if piecewise_ids != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(
            f"{file} does not begin a new token at every blank and mark after a word"
        )
    return definition
