"""64-bit polynomial hashes of many substrings of one text at once."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of a hash over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        ones = np.ones(1, dtype=np.uint64)
        _powers[:] = [np.cumprod(np.concatenate((ones, np.full(size + size // 2, b)))) for b in (BASE, inverse)]
    return _powers


class StringHashes:
    """Hashes of substrings of a byte array: the same bytes give the same hash wherever they stand."""

    def __init__(self, data: np.ndarray):
        powers, self.inverses = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * powers[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]

    def all_of_length(self, length: int) -> np.ndarray:
        """Hashes of every substring of ``length`` bytes, by start."""
        count = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:count]) * self.inverses[:count]
