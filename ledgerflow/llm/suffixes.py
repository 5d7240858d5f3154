"""Suffix arrays by two-stage sorting."""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``data`` (uint8), in order of their first ``depth`` bytes.

    Only suffixes smaller than their successor, the one a byte shorter, are
    sorted by comparison.  Every other suffix follows from its successor's
    place: scanning the buckets of first bytes in order meets the successors
    sorted, and so their predecessors get sorted by being appended.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    change = np.flatnonzero(data[1:] != data[:-1])
    rising = np.zeros(n, bool)  # smaller than the successor; the last suffix is not
    if len(change):
        upto = change[-1] + 1
        rising[:upto] = (data[change] < data[change + 1])[np.searchsorted(change, np.arange(upto))]
    raw = data.tobytes()
    compared = np.array(sorted(np.flatnonzero(rising).tolist(), key=lambda start: raw[start:start + depth]), np.int64)
    bounds = np.searchsorted(data[compared], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))
    buckets = []
    for byte in range(256):
        parts = induced[byte]
        level = np.concatenate(parts) if parts else np.empty(0, np.int64)
        while len(level):  # one more of the same byte in front sorts behind
            level = level[level > 0] - 1
            level = level[data[level] == byte]
            parts.append(level)
        bucket = np.concatenate([*parts, compared[bounds[byte]:bounds[byte + 1]]])
        buckets.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        if len(before):
            order = np.argsort(data[before], kind="stable")
            values, starts = np.unique(data[before][order], return_index=True)
            for value, group in zip(values, np.split(before[order], starts[1:])):
                induced[value].append(group)
    return np.concatenate(buckets)


def shares_prefix(data: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """For neighbours in ``order``: whether ``size`` bytes are there and equal; ``size`` is at least 8."""
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)).view("<u8")[:, 0]
    a, b = order[:-1], order[1:]
    alive = np.flatnonzero(np.maximum(a, b) + size <= len(data))
    for offset in [*range(0, size - 8, 8), size - 8][::-1]:
        alive = alive[words[a[alive] + offset] == words[b[alive] + offset]]
    same = np.zeros(len(a), bool)
    same[alive] = True
    return same
