"""Hash family and error bound shared by the MinHash searches."""

from collections.abc import Iterator
from itertools import accumulate
from math import comb

import numpy as np

from caretrail.llm.words import random_uint64

# Maximum probability that the signature match count rejects a pair exactly at the similarity threshold.
FALSE_NEGATIVE_RATE = 1e-6


def iter_rehashed_shingles(
    shingles: np.ndarray, num_hashes: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield the shingles hashed by each of `num_hashes` functions. Each iteration overwrites the same buffer.

    The top 32 bits of `a * x + b` modulo 2^64 are strongly universal for 32-bit keys (Dietzfelbinger,
    1996). They determine the sort order, so the shift can be deferred until after taking the minimum.
    """
    keys = shingles >> 32
    hashes = np.empty_like(keys)
    for multiplier, offset in random_uint64(2 * num_hashes, seed).reshape(
        num_hashes, 2
    ):
        np.multiply(keys, multiplier, out=hashes)
        hashes += offset
        yield hashes


def compute_min_matches(num_hashes: int, match_prob: float) -> int:
    """Return the most MinHash matches that can be required within `FALSE_NEGATIVE_RATE`, but at least 1."""
    cdf = accumulate(
        comb(num_hashes, k) * match_prob**k * (1 - match_prob) ** (num_hashes - k)
        for k in range(num_hashes)
    )
    return max(sum(tail_prob <= FALSE_NEGATIVE_RATE for tail_prob in cdf), 1)
