"""Expense validation, enrichment, statistics and registry jobs against oracle SQL."""

from __future__ import annotations

import pytest
from ledgerflow.plans import registry as R
from tests.oracle import assert_same_rows

CASES = [
    (R.normalize_registry_text, R.NORMALIZE_REGISTRY_TEXT_SQL, False),
    (R.registry_cnpj_validation, R.REGISTRY_CNPJ_VALIDATION_SQL, False),
    (R.registry_duplicate_ids, R.REGISTRY_DUPLICATE_IDS_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_matches_oracle_sql(spark, request, scale, query, sql, ordered):
    folder = request.getfixturevalue(scale)
    assert_same_rows(query(spark, folder), folder, sql, ordered)
