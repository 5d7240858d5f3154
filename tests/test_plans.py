"""Physical-plan properties: Python only where bytes are decoded, pruned and
broadcast scans, aggregation instead of windows over fact rows."""

from __future__ import annotations

import contextlib
import io
import re
from ledgerflow.functions.cnpj import normalize_cnpj
from ledgerflow.operators.joins import enrich_by_cnpj
from ledgerflow.plans import analytics, ingest, ledger, registry

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def read_schema(plan: str, table: str) -> set[str]:
    for line in plan.splitlines():
        if f"{table}.parquet" in line and "ReadSchema" in line:
            fields = re.search(r"ReadSchema: struct<(.*)>", line).group(1)
            return {f.split(":")[0] for f in fields.split(",")}
    raise AssertionError(f"no scan of {table}")


def test_consolidation_is_jvm_only_pruned_and_broadcast(spark, small):
    plan = plan_of(ledger.consolidated_expenses(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)
    assert read_schema(plan, "ledger_lines") == {"source_file", "reg_ans", "descricao", "vl_saldo_final"}
    assert read_schema(plan, "operator_registry") == {"registro_operadora", "cnpj", "razao_social"}
    assert "BroadcastHashJoin" in plan


def test_staging_filters_reach_the_scan(spark, small):
    plan = plan_of(analytics.quarter_mean_expense(spark, small))
    assert "PushedFilters: [IsNotNull(trimestre), IsNotNull(valor_despesas), IsNotNull(razao_social)]" in plan


def test_archive_decoding_is_the_python_stage(spark, small):
    plan = plan_of(ingest.ingest_ledgers(spark, small))
    assert "MapInArrow" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_keyword_regex_runs_in_generated_code(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(ledger.claims_lines(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    filters = [line for line in plan.splitlines() if "RLIKE" in line and re.search(r"\bFilter ", line)]
    assert filters and all(re.search(r"\*\(\d+\) Filter", line) for line in filters)


def test_filters_on_claims_lines_reach_the_scan(spark, small):
    assert "EqualTo(reg_ans,1)" in plan_of(ledger.claims_lines(spark, small).where("reg_ans = '1'"))


def test_conditions_on_typed_lines_reach_the_scan(spark, small):
    plan = plan_of(ledger.typed_ledger_lines(spark, small, "account = '41' and year = 2025"))
    assert "PushedFilters: [IsNotNull(cd_conta_contabil)" in plan and "EqualTo(cd_conta_contabil,41)" in plan
    typed = ledger.typed_ledger_lines(spark, small)
    kept = ledger.typed_ledger_lines(spark, small, "account = '41' and year = 2025")
    assert sorted(map(str, kept.collect())) == sorted(map(str, typed.where("account = '41' and year = 2025").collect()))
