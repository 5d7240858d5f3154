"""Loads of one quarter at a time against answers over everything loaded so far."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.operators import aggregates as agg
from ledgerflow.plans import quarterly


def contents(frame):
    return sorted(map(str, frame.collect()))


@pytest.fixture(scope="module")
def loaded(spark, small):
    """A warehouse with two quarters, of which one is loaded again, and all that was given."""
    root = tempfile.mkdtemp(prefix="wh-")
    given = tables.expense_staging(spark, small).where("trimestre in ('4T2024', '1T2025') or not trimestre rlike '^[1-4]T[0-9]{4}$'")
    registry = tables.operator_registry(spark, small)
    quarterly.load_by_quarter(spark, root, given, registry)
    return root, given, registry


def test_merged_statistics_equal_those_of_all_rows(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), rng.choice(["SP", "RJ", None]), rng.randrange(5), 10**9 + rng.randrange(-500, 500) / 100) for _ in range(400)]
    rows += [("alone", "SP", 0, 5.0)]
    amounts = spark.createDataFrame(rows, "name string, state string, part int, value double").withColumn("amount", F.col("value").cast("decimal(15,2)"))
    parts = [agg.partial_state_stats(amounts.where(F.col("part") == part), "name") for part in range(5)]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    assert contents(agg.merge_state_stats(merged)) == contents(agg.operator_state_stats(amounts, "name"))
    every = agg.operator_state_stats(amounts, "name", keep_null_keys=True)
    assert every.agg(F.sum("total")).first()[0] == amounts.agg(F.sum("amount")).first()[0]
    assert every.where("legal_name is null or state is null").count() == 5
