"""64-bit hashes of all runs of words of one length, from running sums."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import xxhash

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


@lru_cache(8)
def _powers_upto(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return _powers_upto(base, max(1 << 14, 1 << (n - 1).bit_length()))[:n]


def running_sums(words: Sequence[bytes]) -> np.ndarray:
    """Sums of a polynomial whose coefficients are the hashes of ``words``."""
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(hashes * _powers(_FACTOR, len(words)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, by its first word."""
    return (sums[length:] - sums[:-length]) * _powers(_INVERSE, len(sums) - length)
