"""Ledger-line jobs against their oracle SQL on the sample tables."""

from __future__ import annotations

import pytest

from ledgerflow.plans import ledger as L
from tests.oracle import assert_same_rows

CASES = [
    (L.claims_lines, L.CLAIMS_LINES_SQL, False),
    (L.typed_ledger_lines, L.TYPED_LEDGER_LINES_SQL, False),
    (L.latest_quarter_lines, L.LATEST_QUARTER_LINES_SQL, False),
    (L.identify_ledger_lines, L.IDENTIFY_LEDGER_LINES_SQL, False),
    (L.consolidated_expenses, L.CONSOLIDATED_EXPENSES_SQL, False),
    (L.unmatched_registry_ids, L.UNMATCHED_REGISTRY_IDS_SQL, False),
    (L.stage_metrics, L.STAGE_METRICS_SQL, False),
    (L.ledger_expense_report, L.LEDGER_EXPENSE_REPORT_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_oracle_sql(spark, request, scale, query, sql, ordered):
    folder = request.getfixturevalue(scale)
    assert_same_rows(query(spark, folder), folder, sql, ordered)


def test_salted_join_equals_broadcast_join(spark, small):
    from collections import Counter

    from ledgerflow import tables
    from ledgerflow.operators.joins import identify_lines, salted_left_join

    lines = tables.ledger_lines(spark, small)
    registry = tables.operator_registry(spark, small)
    plain = identify_lines(lines, registry)
    ids = registry.select("registro_operadora", "cnpj", "razao_social")
    salted = salted_left_join(lines, ids, "reg_ans", "registro_operadora", salts=7)
    assert Counter(map(tuple, salted.select(*plain.columns).collect())) == Counter(map(tuple, plain.collect()))
    unbroadcast = identify_lines(lines, registry, broadcast=False)
    assert unbroadcast.count() == plain.count()


def test_broadcast_is_decided_by_size(spark):
    from ledgerflow.operators.joins import bounded_broadcast, text_bytes

    rows = spark.createDataFrame([(1, "abc"), (2, None)], "id int, name string")
    assert text_bytes(rows) == 4 * 8 + 1 + 1 + 3
    assert text_bytes(rows.limit(0)) == 0
    assert bounded_broadcast(rows, max_bytes=36) is rows
    assert bounded_broadcast(rows, max_bytes=37) is not rows
