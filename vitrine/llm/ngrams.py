"""Hashes of words and of runs of words, equal in every process."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of ``a`` followed by ``b``, element by element."""
    key = a * _MIX + b
    return key ^ (key >> np.uint64(29))


def window_keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; none if there are fewer words."""
    n = max(0, len(hashes) - size + 1)
    keys = np.zeros(n, np.uint64)
    for i in range(size):
        keys = joined(keys, hashes[i : i + n])
    return keys
