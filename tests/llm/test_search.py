"""Ranked search against scoring every pair, on small invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def every_pair(docs, queries, k=10):
    counts = [(i, terms(text)) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    found = []
    for item, text in set(queries):
        scores = []
        for i, c in counts:
            m = 25 + 75 * c.total() * n_docs // n_terms
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, times in terms(text).items() if t in c)
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        found += [(item, rank, None if i == math.inf else i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: few words for many ties, odd characters, copies, a very long one and a missing id."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "xyz"] + ["Été", "été", "don't", "你好", "_", "7"]
    rows = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(words, range(len(words), 0, -1), k=rng.choice([0, 2, 5, 40])))) for i in range(3_000)]
    return rows + [(5_000, None), (5_001, ""), (5_002, "ax by " * 50_000), (None, "ax by cz"), (5_003, "ax by cz"), (5_003, "ax by cz")]


@pytest.mark.parametrize("query_bytes", [1 << 24, 60])
def test_equals_scoring_every_pair(spark, texts, monkeypatch, query_bytes):
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    queries = [(1, "ax by cz"), (2, "AX ax, été ÉTÉ"), (3, "你好 don't 7 gz hz hy hx fz fy fx ez ey"), (4, None), (5, "unknown"), (1, "ax by cz")]
    docs = spark.createDataFrame([(*row, 1) for row in texts], "doc_id long, text string, score int").repartition(5)
    items = spark.createDataFrame([(*row, "x") for row in queries], "item_id long, text string, id string")
    got = [tuple(row) for row in search.ranked_texts(docs, items).collect()]
    assert sorted(got, key=str) == every_pair(texts, queries)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.ranked_texts(docs.limit(0), items).count() == 0
    assert search.ranked_texts(docs, items.limit(0)).count() == 0
    assert [row.doc_id for row in search.ranked_texts(docs, items).collect()] == [1]
