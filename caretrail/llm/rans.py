"""Static range asymmetric numeral system (rANS) codec (Duda, 2013) for blocks of token ids.

Symbols are distributed round-robin across interleaved lanes (Giesen, 2014). Each lane has a 64-bit state, and
all lanes share one stream of 32-bit words, so one vectorized operation advances them all. The block layout is
little-endian:

    header       "rANS", symbol count, lane count, steps per segment, CRC-32 of the frequency table
    checkpoints  per segment: offset of its first word, CRC-32 of its symbols, and the state of every lane
    words        the encoded stream
    trailer      CRC-32 of all of the above

Decoding a block requires only the shared frequency table. Each segment can be decoded and verified independently.
"""

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

PRECISION_BITS = 22
MAX_LANES = 1024
SEGMENT_STEPS = 512

_MAGIC = b"rANS"
_HEADER, _TRAILER = "<4s4I", "<I"
_HEADER_BYTES, _TRAILER_BYTES = map(struct.calcsize, (_HEADER, _TRAILER))
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of `ids` serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )


@dataclass(frozen=True)
class FrequencyTable:
    """Symbol frequencies quantized to `2 ** PRECISION_BITS` slots. Zero-frequency symbols cannot be encoded."""

    frequencies: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Self:
        """Build a table that gives each observed symbol one slot and allocates the rest in proportion to `counts`."""
        spare_slots = (1 << PRECISION_BITS) - np.count_nonzero(counts)
        frequencies = (counts > 0) + np.floor(
            counts / max(counts.sum(), 1) * spare_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    @cached_property
    def _first_slots(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode symbols as one block. Short blocks use fewer lanes to keep the checkpoint overhead low."""
        num_lanes = min(-(-max(len(symbols), 1) // SEGMENT_STEPS), MAX_LANES)
        segment_size = num_lanes * SEGMENT_STEPS
        frequencies = self.frequencies[symbols]
        first_slots = self._first_slots[symbols]
        if not frequencies.all():
            raise ValueError("a symbol is missing from the frequency table")

        checkpoints = np.zeros(
            -(-len(symbols) // segment_size), _checkpoint_dtype(num_lanes)
        )
        states = np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64)
        words = []
        words_written = 0
        # rANS is last-in, first-out, so encode the symbols in reverse.
        for start in reversed(range(0, len(symbols), num_lanes)):
            frequency = frequencies[start : start + num_lanes]
            state = states[: len(frequency)]
            overflow_lanes = np.flatnonzero(state >= frequency << (63 - PRECISION_BITS))
            words.append(state[overflow_lanes].astype("<u4"))
            words_written += len(overflow_lanes)
            state[overflow_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION_BITS)
                + remainder
                + first_slots[start : start + num_lanes]
            )
            if start % segment_size == 0:
                checkpoints[start // segment_size] = (
                    words_written,
                    checksum(symbols[start : start + segment_size]),
                    states,
                )
        checkpoints["word"] = words_written - checkpoints["word"]

        header = struct.pack(
            _HEADER,
            _MAGIC,
            len(symbols),
            num_lanes,
            SEGMENT_STEPS,
            checksum(self.frequencies),
        )
        body = b"".join([header, checkpoints.tobytes(), *reversed(words)])
        return body + struct.pack(_TRAILER, zlib.crc32(body))

    def _decode_segment(
        self, checkpoint: np.void, words: np.ndarray, num_symbols: int
    ) -> np.ndarray:
        states = checkpoint["states"].copy()
        word_offset = int(checkpoint["word"])
        symbols = np.empty(num_symbols, np.intp)
        for start in range(0, num_symbols, len(states)):
            decoded = symbols[start : start + len(states)]
            state = states[: len(decoded)]
            slot = state & ((1 << PRECISION_BITS) - 1)
            decoded[:] = self._symbol_of_slot[slot.view(np.int64)]
            state[:] = (
                self.frequencies[decoded] * (state >> PRECISION_BITS)
                + slot
                - self._first_slots[decoded]
            )
            underflow_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[underflow_lanes] = (
                state[underflow_lanes] << 32
                | words[word_offset : word_offset + len(underflow_lanes)]
            )
            word_offset += len(underflow_lanes)
        if checksum(symbols) != checkpoint["checksum"]:
            raise CorruptBlockError("a decoded segment does not match its checksum")
        return symbols.astype(np.int32)

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the block's symbols in `[start, stop)`, decoding only the segments that contain them."""
        body = memoryview(block)[:-_TRAILER_BYTES]
        trailer = block[-_TRAILER_BYTES:]
        if (
            len(body) < _HEADER_BYTES
            or struct.pack(_TRAILER, zlib.crc32(body)) != trailer
        ):
            raise CorruptBlockError("the block does not match its checksum")
        magic, num_symbols, num_lanes, segment_steps, table_checksum = (
            struct.unpack_from(_HEADER, body)
        )
        if (magic, table_checksum) != (_MAGIC, checksum(self.frequencies)):
            raise CorruptBlockError("the block was not coded with this frequency table")

        segment_size, stop = num_lanes * segment_steps, (
            num_symbols if stop is None else min(stop, num_symbols)
        )
        checkpoints = np.frombuffer(
            body,
            _checkpoint_dtype(num_lanes),
            -(-num_symbols // segment_size),
            _HEADER_BYTES,
        )
        words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
        aligned_start = start - start % segment_size
        segments = [
            self._decode_segment(
                checkpoints[offset // segment_size],
                words,
                min(segment_size, num_symbols - offset),
            )
            for offset in range(aligned_start, stop, segment_size)
        ]
        return np.concatenate([np.zeros(0, np.int32), *segments])[
            start - aligned_start : stop - aligned_start
        ]
