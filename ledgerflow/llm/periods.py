"""Find stretches of a text that repeat with a period, and collapse them.

A run is a stretch of words with a smallest period that fits into it at least
twice and that no neighbouring word continues.  Every run holds a Lyndon word
of its period's length, the longest that starts at its place, in one of the two
orders of the words.  So each place gives two candidates, and how far their
period reaches in both directions is looked up in the suffix trees of the words
and of their reversal.

Most texts have no long run.  All words of one stand in groups of words that
occur twice, so trees are built only for stretches made of such groups.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .hashing import mix
from .rows import map_batches, text_bytes
from .suffix_trees import Extensions, SuffixTree

LEAST_WORDS = 12  # of a run

Run = tuple[int, int, int]  # start, length and period, in words


def _longest_lyndon(ranks: list[int]) -> list[int]:
    """Where the longest Lyndon word from each place ends: at the next suffix that is smaller."""
    ends, open_ = [len(ranks)] * len(ranks), []
    for place, rank in enumerate(ranks):
        while open_ and ranks[open_[-1]] > rank:
            ends[open_.pop()] = place
        open_.append(place)
    return ends


def runs(symbols: list[int]) -> list[Run]:
    """All runs of a sequence (integers from 0 on), by start and period."""
    n = len(symbols)
    if n < 2:
        return []
    tree = SuffixTree(symbols)
    ahead, behind = Extensions(tree), Extensions(SuffixTree(symbols[::-1]))
    falling = [0] * (n + 1)
    for rank, suffix in enumerate(tree.tour(falling=True)[0]):
        falling[suffix] = rank
    starts = np.tile(np.arange(n), 2)
    nexts = np.array(_longest_lyndon(ahead.ranks[:n].tolist()) + _longest_lyndon(falling[:n]))
    starts, nexts = starts[nexts < n], nexts[nexts < n]
    last = nexts + ahead.common(starts, nexts)
    first = starts - behind.common(n - starts, n - nexts)
    found = np.stack([first, last - first, nexts - starts], axis=1)
    found = np.unique(found[found[:, 1] >= 2 * found[:, 2]], axis=0)
    return list(map(tuple, found[np.lexsort((found[:, 2], found[:, 0]))].tolist()))


def _spans(marked: np.ndarray) -> np.ndarray:
    """First and end of each stretch of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]))).reshape(-1, 2)


def _repeating_stretches(symbols: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Stretches made of groups of ``size`` symbols that occur twice in the same stretch."""
    found, open_ = [], [(0, len(symbols))]
    while open_:
        start, end = open_.pop()
        groups = np.zeros(max(0, end - start - size + 1), np.uint64)
        for offset in range(size):
            groups = mix(groups + symbols[start + offset:start + offset + len(groups)] + np.uint64(1))
        ordered = np.sort(groups)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(twice):
            continue
        covered = np.zeros(end - start + 1, np.int64)
        places = np.flatnonzero(np.isin(groups, twice))
        np.add.at(covered, places, 1)
        np.add.at(covered, places + size, -1)
        spans = _spans(np.cumsum(covered)[:-1] > 0)
        if len(spans) == 1 and spans[0][1] - spans[0][0] == end - start:
            found.append((start, end))
        else:
            open_ += [(start + a, start + b) for a, b in spans.tolist()]
    return found


def long_runs(words: list, least: int = LEAST_WORDS) -> list[Run]:
    """Runs of at least ``least`` words, by start and period.

    A run of ``least`` words or more agrees with itself, a period further on,
    for half as many words in a row or more.
    """
    numbers: dict = {}
    symbols = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.uint64)
    found = []
    for start, end in _repeating_stretches(symbols, max(1, (least + 1) // 2)):
        found += [(start + first, length, period) for first, length, period in runs(symbols[start:end].tolist()) if length >= least]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list, found: list[Run]) -> list:
    """``words`` without those that any run holds behind its first period."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0)] if found else words


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Per text its runs of ``least`` words or more and what is left when each keeps one period.

    Returns ``key``, ``n_runs``, ``start``, ``length``, ``period`` and
    ``exponent_milli`` (a thousand times length by period) of the longest run,
    the first of equals, ``runs_sha256`` over the lines ``start,length,period``
    of all runs, and ``collapsed``, the words left, joined by blanks.

    Words are separated by ASCII white space and compared exactly.  Null and
    empty texts have no words: no runs, nulls for the longest and an empty
    ``collapsed``.  Memory grows with a text's longest repeating stretch, by
    about a kilobyte a word.  Every row counts, also with repeated or missing keys.
    """
    names = ["n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed"]

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for content in text_bytes(batch.column(1)):
            words = content.split()
            found = long_runs(words, least)
            start, length, period = min(found, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
            lines = "".join(f"{a},{b},{c}\n" for a, b, c in found)
            rows.append((len(found), start, length, period, 1000 * length // period if found else None,
                         hashlib.sha256(lines.encode()).hexdigest(), b" ".join(collapsed(words, found)).decode()))
        columns = list(zip(*rows)) or [()] * len(names)
        kinds = [pa.int64()] * 5 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], [key, *names])

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), convert, f"`{key}` {kind}, n_runs long, start long, length long, period long, "
                       "exponent_milli long, runs_sha256 string, collapsed string")
