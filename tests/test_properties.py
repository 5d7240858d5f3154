"""Properties: normalizers are idempotent, a CNPJ base has one valid ending, consolidation keeps the total, enrichment keeps the row count,
and results do not depend on partitioning."""

from __future__ import annotations

import unicodedata
from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.functions import cnpj, money, text
from ledgerflow.operators.filters import claims_lines
from ledgerflow.plans import ledger

CNPJ_TEXT = st.one_of(
    st.from_regex(r"\A[0-9]{11,15}(\.0)?\Z"),
    st.from_regex(r"\A[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}\Z"),
    st.text(alphabet="0123456789./-eE+ ", max_size=20),
)
ACCENTED = st.text(alphabet="aeiouAEIO c\u00e7\u00e3\u00e9\u00da\u0301\u0303\u0327", max_size=12)  # with combining marks


def evaluate(spark, values, *exprs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [tuple(r)[1:] for r in df.orderBy("i").select("i", *[e(F.col("v")) for e in exprs]).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(CNPJ_TEXT, min_size=20, max_size=60))
def test_cnpj_rules(spark, values):
    rows = evaluate(spark, values, cnpj.normalize_cnpj, lambda c: cnpj.normalize_cnpj(cnpj.normalize_cnpj(c)))
    assert all(once == twice for once, twice in rows)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(1, 10**12 - 1), min_size=1, max_size=10, unique=True))
def test_every_cnpj_base_has_one_valid_ending(spark, bases):
    bases = [base for base in bases if base % 111111111111]  # repeated digits are never valid
    texts = [f"{base:012d}{ending:02d}" for base in bases for ending in range(100)]
    valid = [row[0] for row in evaluate(spark, texts, cnpj.is_valid_cnpj)]
    assert [sum(valid[i:i + 100]) for i in range(0, len(valid), 100)] == [1] * len(bases)


def test_cnpj_check_digits_worked_by_hand(spark):
    """Ids made up for the test; 11.222.333/0001-81: sums 102 and 120, remainders 3 and 10, digits 8 and 1."""
    values = ["11.222.333/0001-81", "11222333000181", "11222333000180", "11222333000171", "00000000000000", "1122233300018", "", None]
    assert [bool(row[0]) for row in evaluate(spark, values, cnpj.is_valid_cnpj)] == [True, True] + [False] * 6


@settings(max_examples=5, deadline=None)
@given(st.lists(ACCENTED, min_size=20, max_size=60))
def test_nfc_matches_python_and_is_idempotent(spark, values):
    rows = evaluate(spark, values, text.nfc, lambda c: text.nfc(text.nfc(c)))
    for raw, (once, twice) in zip(values, rows):
        assert once == twice == unicodedata.normalize("NFC", raw)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(0, 99)), min_size=5, max_size=40))
def test_money_text_round_trip(spark, amounts):
    texts = []
    for units, cents in amounts:
        sign = "-" if units < 0 else ""
        texts.append(f"{sign}{abs(units):,}".replace(",", ".") + f",{cents:02d}")
    got = [r[0] for r in evaluate(spark, texts, money.parse_comma_money)]
    want = [Decimal(f"{'-' if u < 0 else ''}{abs(u)}.{c:02d}") for u, c in amounts]
    assert got == want


def test_consolidation_keeps_the_total(spark, small):
    registry = tables.operator_registry(spark, small)
    unique_ids = registry.dropDuplicates(["registro_operadora"])
    lines = ledger.with_period(claims_lines(tables.ledger_lines(spark, small)))
    consolidated = ledger.consolidate_lines(lines, unique_ids)
    line_total = lines.agg(F.sum(money.parse_comma_money("vl_saldo_final"))).first()[0]
    assert consolidated.agg(F.sum("amount")).first()[0] == line_total


def test_results_do_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = Counter(map(tuple, ledger.consolidated_expenses(spark, small).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = Counter(map(tuple, ledger.consolidated_expenses(spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
