"""Analytical queries against their oracle SQL on the sample tables."""

from __future__ import annotations

import pytest

from ledgerflow.plans import analytics as A
from tests.oracle import assert_same_rows

CASES = [
    (A.operator_quarter_totals, A.OPERATOR_QUARTER_TOTALS_SQL, False),
    (A.quarter_mean_expense, A.QUARTER_MEAN_EXPENSE_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_matches_oracle_sql(spark, request, scale, query, sql, ordered):
    folder = request.getfixturevalue(scale)
    assert_same_rows(query(spark, folder), folder, sql, ordered)


def test_first_last_by_ranks_equals_min_max_by(spark, medium):
    from pyspark.sql import functions as F

    from ledgerflow.operators import aggregates as agg
    facts = A.facts(spark, medium)
    totals = facts.groupBy("legal_name", "year", "quarter").agg(F.sum("amount").alias("total"))
    ranked = agg.rank_periods(totals)
    first = ranked.where("rank_asc = 1").select("legal_name", F.col("total").alias("first_total"))
    last = ranked.where("rank_desc = 1").select("legal_name", F.col("total").alias("last_total"))
    by_rank = sorted(map(tuple, first.join(last, "legal_name").collect()))
    by_agg = sorted(map(tuple, agg.growth_by_name(facts).select("legal_name", "first_total", "last_total").collect()))
    assert by_rank == by_agg
