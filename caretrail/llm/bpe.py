"""Byte-pair encoding (BPE) and decoding, with words split at boundaries that no merge can cross.

If two bytes are never adjacent in any vocabulary token, no merge can join them. A word can be split between
them and its fragments merged separately, which gives the same result as merging the whole word. Fragments
are short and independent, so a task merges all fragments of the same length as one vectorized matrix.

Words come from the tokenizer file's own normalizer and pre-tokenizer, so Unicode handling matches the
`tokenizers` library exactly.
"""

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from caretrail.llm.batches import (
    broadcast,
    map_batches,
    compute_slice_bounds,
    iter_text_slices,
)
from caretrail.llm.pieces import (
    SLICE_BYTES,
    CachedPieceEncoder,
    load_tokenizer,
    read_tokenizer_definition,
)
from caretrail.llm.ragged import RaggedArray, find, lengths_to_offsets, concat_ranges
from caretrail.llm.tables import select_id_and_text

# The vectorized merge is quadratic in the matrix width, so longer fragments are merged individually.
MAX_MATRIX_WIDTH = 48
# Merging is cheap, so only the more frequent pieces are worth caching.
MAX_CACHE_BYTES = 48 << 20
_DECODE_BATCH_TOKENS = 1 << 19

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_LATIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
# Code points below this value represent bytes. Those at or above it are placeholders for added tokens.
_FIRST_ADDED_TOKEN = 512


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


class BytePairCodec:
    """Byte-level BPE encoder and decoder, built from a JSON definition in the `tokenizers` library format."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        unsupported_options += [
            token[flag] for token in spec["added_tokens"] for flag in flags
        ]
        is_byte_level = '"ByteLevel"' in json.dumps(
            spec["pre_tokenizer"]
        ) and decoder in (None, "ByteLevel")
        if model["type"] != "BPE" or not is_byte_level or any(unsupported_options):
            raise ValueError("only plain byte-level BPE tokenizers are supported")

        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._decodes_bytes = decoder == "ByteLevel"
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._ids = vocab | added_tokens
        self._added = {
            content: chr(code_point)
            for code_point, content in enumerate(added_tokens, _FIRST_ADDED_TOKEN)
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Initial token id of each character, within a word (row 0) and at the end of a word (row 1).
        self._first_ids = np.zeros(
            (2, _FIRST_ADDED_TOKEN + len(added_tokens)), np.int64
        )
        self._first_ids[:, _FIRST_ADDED_TOKEN:] = list(added_tokens.values())
        for character in _build_char_to_byte_map():
            self._first_ids[:, ord(character)] = (
                vocab[character],
                vocab[character + suffix],
            )
        inner_pairs = {
            pair for token in vocab for pair in pairwise(token.removesuffix(suffix))
        }
        self._inner_pairs = np.sort(
            [ord(left) << 32 | ord(right) for left, right in inner_pairs]
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = np.array([vocab[left + right] for left, right in merges])
        sorted_pairs = sorted(
            (left << 32 | right, rank) for (left, right), rank in self._ranks.items()
        )
        self._pairs, self._pair_ranks = np.array(sorted_pairs).T.copy()

    def fragments(self, words: list[str]) -> RaggedArray:
        """Return the words' single-byte token ids, split at word ends and wherever no merge can cross."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[lengths_to_offsets(list(map(len, words)))] = True
        ids = self._first_ids[is_boundary[1:].astype(np.intp), code_points]
        is_boundary[1:-1] |= ~find(
            self._inner_pairs, code_points[:-1] << 32 | code_points[1:]
        )[1]
        return RaggedArray(ids, np.flatnonzero(is_boundary))

    def _merge_one(self, fragment: list[int]) -> list[int]:
        """Apply merges to one fragment in rank order, breaking ties from left to right, in O(n log n) time."""
        ids, get_rank = [*fragment, None], self._ranks.get
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(ids)))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((ids[pos], ids[right])) != rank:
                continue
            ids[pos], ids[right] = int(self._merged[rank]), None
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (
                    left >= 0
                    and (rank := get_rank((ids[left], ids[next_pos[left]]))) is not None
                ):
                    heapq.heappush(heap, (rank, left))
        return [token for token in ids if token is not None]

    def _merge(self, fragments: RaggedArray) -> RaggedArray:
        """Apply merges to all fragments. After its best pair is merged, a fragment joins the next narrower matrix."""
        ids = fragments.values.copy()
        starts = fragments.starts
        lengths = fragments.lengths
        for row in np.flatnonzero(lengths > MAX_MATRIX_WIDTH):
            merged = self._merge_one(fragments[row].tolist())
            ids[starts[row] : starts[row] + len(merged)], lengths[row] = merged, len(
                merged
            )
        for width in range(min(lengths.max(initial=0), MAX_MATRIX_WIDTH), 1, -1):
            rows = np.flatnonzero(lengths == width)
            positions = starts[rows, None] + np.arange(width - 1)
            left, right = ids[positions], ids[positions + 1]
            pair_indices, is_merge = find(self._pairs, left << 32 | right)
            ranks = np.where(
                is_merge,
                self._pair_ranks.take(pair_indices, mode="clip"),
                len(self._merged),
            )
            best_pos = ranks.argmin(axis=1)
            has_merge = is_merge.any(axis=1)
            ids[positions[has_merge]] = np.where(
                np.arange(width - 1) < best_pos[:, None], left, right
            )[has_merge]
            ids[(starts[rows] + best_pos)[has_merge]] = self._merged[
                ranks.min(axis=1)[has_merge]
            ]
            lengths[rows[has_merge]] -= 1
        return RaggedArray(
            ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def _library_words(self, text: str) -> list[str]:
        text = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    @cached_property
    def _latin_spellings(self) -> dict[int, str] | None:
        """Translation table for Latin-1 letters and a leading space; None unless the library maps each separately."""
        translation = {
            ord(letter): "".join(self._library_words(letter))
            for letter in _LATIN_LETTERS
        }
        translation[ord(" ")] = "".join(self._library_words(" a")).removesuffix(
            translation[ord("a")]
        )
        probe = f" {_LATIN_LETTERS}{_LATIN_LETTERS[::-1]}"
        return (
            translation
            if self._library_words(probe) == [probe.translate(translation)]
            else None
        )

    def _words(self, piece: str) -> list[str]:
        if self._latin_spellings and _LATIN_WORD.fullmatch(piece):
            return [piece.translate(self._latin_spellings)]
        words = []
        for part in self._added_pattern.split(piece):
            words += (
                [self._added[part]]
                if part in self._added
                else self._library_words(part)
            )
        return words

    def _encode_pieces(self, pieces: list[str]) -> Iterator[list[int]]:
        for batch in batched(pieces, 20_000):
            piece_words = list(map(self._words, batch))
            fragments = self.fragments(list(chain.from_iterable(piece_words)))
            merged = self._merge(fragments)
            piece_offsets = np.searchsorted(
                fragments.offsets,
                lengths_to_offsets([len("".join(words)) for words in piece_words]),
            )
            ids = merged.values.tolist()
            yield from (
                ids[start:stop]
                for start, stop in pairwise(merged.offsets[piece_offsets].tolist())
            )

    @cached_property
    def _memory(self) -> CachedPieceEncoder:
        return CachedPieceEncoder(self._encode_pieces, MAX_CACHE_BYTES)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to decoded bytes, with nulls for unused ids."""
        char_to_byte = _build_char_to_byte_map()

        def token_to_bytes(token: str) -> bytes:
            is_byte_level = self._decodes_bytes and char_to_byte.keys() >= set(token)
            return (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )

        id_to_bytes = {
            token_id: token_to_bytes(token) for token, token_id in self._ids.items()
        }
        return pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary())

    def encode(self, texts: pa.Array) -> RaggedArray:
        return self._memory.encode(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. If the tokenizer has no decoder, join the tokens with spaces."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        rows = RaggedArray(
            ids.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
        )
        is_known_id = np.r_[False, self._spellings.is_valid(), False]
        rows = rows.where(is_known_id.take(rows.values + 1, mode="clip"))
        tokens = rows.with_values(self._spellings.take(rows.values)).as_lists()
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(tokens, b"").to_pylist()
            ]
        )


@dataclass(frozen=True)
class _BroadcastCodec:
    """Tokenizer definition to broadcast. Each Python worker builds the codec once and reuses it across tasks."""

    definition: str

    @cached_property
    def codec(self) -> BytePairCodec:
        return BytePairCodec(self.definition)


def _decode_slices(
    codec: BytePairCodec, doc_ids: pa.Array, ids: pa.Array
) -> Iterator[list]:
    for start, stop in compute_slice_bounds(
        ids.value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_TOKENS
    ):
        yield [doc_ids[start:stop], ids[start:stop], codec.decode(ids[start:stop])]


def encode_documents(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `token_ids` and optionally the `decoded` text for each input row.

    Token ids match the `tokenizers` library without added special tokens, truncation or padding. A special
    token that appears literally in a text is encoded as its id. Null and empty texts produce no tokens.
    Document ids are passed through, including nulls and duplicates, and an empty corpus returns no rows.
    """
    broadcast_codec = broadcast(
        docs.sparkSession, _BroadcastCodec(read_tokenizer_definition(tokenizer_path))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for part in (
            part for batch in batches for part in iter_text_slices(batch, SLICE_BYTES)
        ):
            columns = [
                part["doc_id"],
                broadcast_codec.value.codec.encode(part["text"]).as_lists(),
            ]
            yield from (
                _decode_slices(broadcast_codec.value.codec, *columns)
                if with_decoded
                else [columns]
            )

    ddl = "doc_id long, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(select_id_and_text(docs), encode, ddl)


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `(doc_id, token_ids)` rows into `(doc_id, text)` rows, keeping special tokens.

    A null list is treated as empty, and null or unknown ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_codec = broadcast(
        encoded_df.sparkSession,
        _BroadcastCodec(read_tokenizer_definition(tokenizer_path)),
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield from (
                [doc_ids, texts]
                for doc_ids, _, texts in _decode_slices(
                    broadcast_codec.value.codec, *batch.columns
                )
            )

    tokens_df = encoded_df.selectExpr("bigint(doc_id)", "cast(token_ids AS array<int>)")
    return map_batches(tokens_df, decode, "doc_id long, text string")
