"""64-bit hashes of many substrings of one byte string at once.

A polynomial over the bytes, modulo 2**64, gives every substring's hash from
two prefix sums.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    grown = [np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)])) for base in (BASE, INVERSE)]
    return grown[0], grown[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SubstringHashes:
    """Hashes of substrings of ``data``."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _powers(1 << max(12, len(data).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per substring ``data[start:end]``; equal substrings have equal hashes."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every substring of ``size`` bytes, by start."""
        count = len(self._sums) - size
        return mix((self._sums[size:] - self._sums[:count]) * self._inverse[:count])
