"""Analytical questions on a few expenses made up for the test, worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerflow import tables
from ledgerflow.plans import analytics, insights

SP, RJ = "11222333000181", "11444777000161"

# Means per quarter: 1T2024 440/6 = 73.33, 2T2024 125.50, 1T2025 236.67, 3T2025 150.
EXPENSES = [
    (SP, "ALFA", "1T2024", "100"), (SP, "ALFA", "2T2024", "50"), (SP, "ALFA", "3T2025", "150"),
    (RJ, "BETA", "1T2024", "200"), (RJ, "BETA", "2T2024", "201"), (RJ, "BETA", "1T2025", "400"),
    (SP, "CASA", "1T2024", "60"), (RJ, "CASA", "1T2024", "40"), (SP, "CASA", "1T2025", "300"),
    (SP, "DADO", "1T2024", "30"),
    (RJ, "ERVA", "1T2024", "10"), (RJ, "ERVA", "1T2025", "10"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("worked"))
    staged = [(cnpj, name, period, period[2:], amount) for cnpj, name, period, amount in EXPENSES]
    spark.createDataFrame(staged, ", ".join(f"{c} string" for c in tables.STAGING_COLUMNS)).write.parquet(f"{path}/expense_staging.parquet")
    known = [{"registro_operadora": "1", "cnpj": SP, "razao_social": "X", "uf": "SP"}, {"registro_operadora": "2", "cnpj": RJ, "razao_social": "Y", "uf": "RJ"}]
    rows = [tuple(row.get(c) for c in tables.REGISTRY_COLUMNS) for row in known]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in tables.REGISTRY_COLUMNS)).write.parquet(f"{path}/operator_registry.parquet")
    return path


def test_growth(spark, folder):
    growth = {row.legal_name: row for row in analytics.operator_growth(spark, folder).collect()}
    assert {name: row.growth_percent for name, row in growth.items()} == {
        "ALFA": Decimal("50.00"), "BETA": Decimal("100.00"), "CASA": Decimal("200.00"), "DADO": None, "ERVA": None}
    assert (growth["ALFA"].first_period, growth["ALFA"].last_period, growth["ALFA"].quarters) == ("1T2024", "3T2025", 3)
    assert [tuple(row) for row in analytics.top_growth(spark, folder).collect()] == [
        ("CASA", Decimal("200.00")), ("BETA", Decimal("100.00")), ("ALFA", Decimal("50.00"))]


def test_above_the_mean(spark, folder):
    above = {row.legal_name: row.periods for row in analytics.operator_above_average_quarters(spark, folder).collect()}
    assert above == {"ALFA": ["2024-1"], "BETA": ["2024-1", "2024-2", "2025-1"], "CASA": ["2025-1"]}
    assert analytics.above_average_operators(spark, folder).first()[0] == 1
    assert analytics.above_average_latest_quarters(spark, folder).first()[0] == 1


def test_quarter_ranks(spark, folder):
    ranks = {(row.legal_name, row.year, row.quarter): (row.from_oldest, row.from_newest) for row in analytics.operator_quarter_ranks(spark, folder).collect()}
    assert len(ranks) == 11
    assert (ranks["ALFA", 2024, 1], ranks["ALFA", 2024, 2], ranks["ALFA", 2025, 3]) == ((1, 3), (2, 2), (3, 1))


def test_growth_by_state(spark, folder):
    """SP falls from 190 to 150, RJ rises from 250 to 410."""
    growth = {row.state: (row.growth_percent, row.quarters) for row in insights.claims_growth_by_state(spark, folder).collect()}
    assert growth == {"SP": (Decimal("-21.05"), 4), "RJ": (Decimal("64.00"), 3)}
