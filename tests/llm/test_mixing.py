"""Source targets, seats by highest quotients and the mix itself, on small invented texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import mixing


def dealt(claims, most, seats):
    """Seats handed out one at a time."""
    held = Counter()
    for _ in range(seats):
        free = [i for i in claims if held[i] < most[i]]
        if not free:
            break
        held[max(free, key=lambda i: (claims[i] / (2 * held[i] + 1), -i))] += 1
    return {i: held[i] for i in claims}


@pytest.mark.parametrize("seats", [0, 1, 40, 1000])
def test_seats_go_to_the_highest_quotients(spark, seats):
    rng = random.Random(seats)
    claims = {i: rng.choice([1.0, 2.5, 7.0, 40.0, 900.0]) for i in range(60)}
    parties = spark.createDataFrame([(i, claim, 10**6) for i, claim in claims.items()], "i long, claim double, most long")
    got = {row.i: row.seats for row in mixing.apportion(parties, seats, ["i"]).collect()}
    assert got == dealt(claims, Counter({i: 10**6 for i in claims}), seats)


def test_targets_stop_at_repeats_of_the_source(spark):
    rows = [("big", 1, 900), ("small", 5, 40), ("tiny", 2, 10), ("unweighed", 0, 50), ("empty", 3, 0)]
    sources = spark.createDataFrame(rows, "source string, weight long, source_size long")
    targets = {row.source: row.target for row in mixing.source_targets(sources, repeats=3).collect()}
    assert targets == {"big": 850.0, "small": 120.0, "tiny": 30.0, "unweighed": 0.0, "empty": 0.0}


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts of a large, a small and an unnamed source, with columns named like the results."""
    rng = random.Random(3)
    rows = [(i, rng.choices(["a", "b", None], [8, 1, 2])[0], " ".join(f"w{k}" for k in range(rng.choice([0, 1, 30, 90, 400]))), "x") for i in range(300)]
    rows += [(400, "a", None, "x"), (401, "a", "", "x"), (402, "a", " \n ", "x"), (403, "b", "long " * 5_000, "x"), (404, "none", None, "x")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size string")


def test_mix_meets_targets(spark, docs):
    weights = spark.createDataFrame([("a", 2), ("b", 5), (None, 1)], "source string, weight int")
    mix = mixing.mix_sources(docs, weights)
    rows = {row.doc_id: row for row in mix.collect()}
    assert len(rows) == 305
    assert all(row.taken <= 3 * row.size and row.taken == row.copies * row.size + row.part_words for row in rows.values())
    source = {row.doc_id: row.source for row in docs.collect()}
    taken = Counter()
    for i, row in rows.items():
        taken[source[i]] += row.taken
    for i, row in rows.items():
        assert abs(taken[source[i]] - row.target) <= 2 * mixing.BLOCK
    again = mixing.mix_sources(docs.repartition(7, "text"), weights)
    assert {row.doc_id: row for row in again.collect()} == rows

    words = Counter()
    for row in mixing.mixed_texts(docs, mix).collect():
        words[row.doc_id] += len(row.text.split())
    assert words == Counter({i: row.taken for i, row in rows.items() if row.taken})


def test_repeated_rows_and_empty_tables(spark, docs):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    twice = spark.createDataFrame([(1, "a", "one two three " * 20)] * 2, "doc_id long, source string, text string")
    assert sum(row.taken for row in mixing.mix_sources(twice, weights).collect()) == pytest.approx(120, abs=mixing.BLOCK)
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0
    assert mixing.mix_sources(docs.where(F.col("text").isNull()), weights).where("taken > 0").count() == 0
