"""Periodic runs against trying every period, on invented words."""

from __future__ import annotations

import random

from ledgerflow.llm.periods import long_runs, periodic_runs, runs


def every_period(symbols):
    found = []
    for q in range(1, len(symbols) // 2 + 1):
        i = 0
        while i + q < len(symbols):
            j = i
            while j + q < len(symbols) and symbols[j] == symbols[j + q]:
                j += 1
            part = symbols[i:j + q]
            if j - i >= q and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_equals_trying_every_period():
    rng = random.Random(1)
    for _ in range(1_500):
        n = rng.randint(0, 40)
        symbols = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(n)]
        if n > 4 and rng.random() < 0.5:
            start, period = rng.randrange(n), rng.randint(1, 6)
            symbols = [symbols[i if i < start else min(n - 1, start + (i - start) % period)] for i in range(n)]
        expected = every_period(symbols)
        assert runs(symbols) == expected
        for least in (3, 12):
            assert long_runs(symbols, least) == [run for run in expected if run[1] >= least]


def test_texts(spark):
    menu = "home about contact"
    rows = [(1, f"start {menu} {menu}\n{menu}  {menu} {menu} end"), (2, None), (3, ""), (3, " \t"), (None, "a " * 30),
            (5, "no run at all"), (6, "word " * 30_000), (7, " ".join(["é"] * 12 + ["x"] + ["b c"] * 6))]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, period string")
    found = sorted(((row.doc_id, row.n_runs, row.start, row.length, row.period, row.exponent_milli, row.collapsed)
                    for row in periodic_runs(docs).collect()), key=str)
    assert found == sorted([
        (1, 1, 1, 15, 3, 5000, f"start {menu} end"), (2, 0, None, None, None, None, ""), (3, 0, None, None, None, None, ""),
        (3, 0, None, None, None, None, ""), (None, 1, 0, 30, 1, 30000, "a"), (5, 0, None, None, None, None, "no run at all"),
        (6, 1, 0, 30_000, 1, 30_000_000, "word"), (7, 2, 0, 12, 1, 12000, "é x b c")], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0
