"""Vectorised hashing of byte ranges, for tasks that look at every position of a text.

A prefix sum of ``value(byte) * base**position`` modulo 2**64 gives the hash of
any range by one subtraction, moved back to position 0 by the inverse power.
Equal ranges have equal hashes wherever they stand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
MIX = np.uint64(0xBF58476D1CE4E5B9)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of all bits over all bits (in a new array)."""
    h = h ^ (h >> np.uint64(31))
    h *= MIX
    h ^= h >> np.uint64(29)
    return h


@lru_cache(maxsize=4)
def byte_values(seed: int) -> np.ndarray:
    """A pseudo-random 64-bit value for each byte."""
    x = (np.arange(1, 257, dtype=np.uint64) + np.uint64(256 * seed)) * np.uint64(BASE)
    return mixed(mixed(x))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    forth, back = np.ones(size, np.uint64), np.ones(size, np.uint64)
    forth[1:], back[1:] = BASE, pow(BASE, -1, 1 << 64)
    return np.cumprod(forth), np.cumprod(back)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    return _powers(1 << max(20, (n - 1).bit_length()))


class RangeHash:
    """Hashes of ranges of one byte array."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        forth, self.back = powers(len(data) + 1)
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_values(seed)[data] * forth[: len(data)], out=self.prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the ranges [start, end)."""
        return mixed((self.prefix[end] - self.prefix[start]) * self.back[start])

    def all_of(self, size: int) -> np.ndarray:
        """Hashes of the ranges of ``size`` bytes at every position."""
        n = len(self.prefix) - size
        return mixed((self.prefix[size:] - self.prefix[:n]) * self.back[:n]) if n > 0 else np.zeros(0, np.uint64)
