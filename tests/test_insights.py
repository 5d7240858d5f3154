"""Account, series, ratio, reconciliation and late-file views against oracle SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import insights as N
from ledgerflow.plans import ledger, ratios, reconciliation
from tests.oracle import assert_same_rows

CASES = [
    (N.claims_by_account, N.CLAIMS_BY_ACCOUNT_SQL),
    (N.operator_quarter_series, N.OPERATOR_QUARTER_SERIES_SQL),
    (N.late_republications, N.LATE_REPUBLICATIONS_SQL),
    (N.operator_share_by_state, N.OPERATOR_SHARE_BY_STATE_SQL),
    (N.account_hierarchy_check, N.ACCOUNT_HIERARCHY_CHECK_SQL),
    (ratios.claims_ratio, ratios.CLAIMS_RATIO_SQL),
    (reconciliation.expense_reconciliation, reconciliation.EXPENSE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_matches_oracle_sql(spark, request, scale, query, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(query(spark, folder), folder, sql)


def test_a_staged_copy_agrees(spark, small):
    ledgers = ledger.consolidated(spark, small)
    copy = ledgers.select("cnpj", F.col("period").alias("trimestre"), F.col("amount").cast("string").alias("valor_despesas"))
    assert reconciliation.disagreements(ledgers, copy).count() == 0
