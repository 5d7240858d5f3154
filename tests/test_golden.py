"""End to end on a small golden dataset built here: three quarterly archives
(UTF-8 with byte-order mark, Latin-1 with reordered columns, a workbook), a
registry with a duplicate CNPJ, through consolidation, the ZIP export read back
as staged text, validation, enrichment, statistics and the three analyses.
All operators, ids and amounts are made up for the test."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.operators import aggregates as agg
from ledgerflow.operators.staging import staging_facts, validated_staging
from ledgerflow.plans import exports, ingest, ledger
from ledgerflow.sinks import files
from tests.test_archives import archives_df, make_xlsx, make_zip

REGISTRY = [  # registry id, cnpj, legal name, state
    ("100001", "11222333000181", "ALFA", "SP"),
    ("100002", "01234567000195", "BETA", "RJ"),
    ("100003", "11444777000161", "GAMA", "SP"),
    ("100004", "11222333000182", "DELTA", "MG"),
    ("100005", "12345678000195", "EPS", None),
    ("100006", "98765432000198", "ZETA", "RS"),
    ("100007", "11222333000181", "ALFA FILIAL", "BA"),
]
CLAIM = "Eventos conhecidos"


def registry_df(spark):
    rows = []
    for rid, cnpj, name, uf in REGISTRY:
        row = {c: None for c in tables.REGISTRY_COLUMNS}
        row.update(registro_operadora=rid, cnpj=cnpj, razao_social=name, uf=uf, modalidade="Medicina de Grupo")
        rows.append(tuple(row[c] for c in tables.REGISTRY_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in tables.REGISTRY_COLUMNS))


@pytest.fixture(scope="module")
def golden(spark):
    q1 = ["DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"]
    for rid, amount in [("100001", "1.000,00"), ("100001", "500,00"), ("100002", "300,00"), ("100003", "-50,00"),
                        ("100004", "4.000,00"), ("100005", "200,00"), ("100009", "80,00")]:
        q1.append(f"2025-01-01;{rid};411;{CLAIM};0,00;{amount}")
    q1.append("2025-01-01;100001;31;Receitas;0,00;9.999,99")
    q2 = ["vl_saldo_final;Reg ANS;DS_CONTA;data"]
    for rid, amount in [("100001", "2.000,00"), ("100002", "2.500,00"), ("100003", "0,00"), ("100005", "100,00"),
                        ("100006", "700,00")]:
        q2.append(f"{amount};{rid};Sinistros a liquidar em rede própria;2025-04-01")
    sheet = [["DATA", "REG ANS", "DSCONTA", "VL_SALDO_FINAL"]]
    for rid, amount in [(100001, 3000), (100002, 400), (100003, 250), (100004, 4000)]:
        sheet.append(["2025-07-01", rid, CLAIM, amount])
    archives = archives_df(spark, [
        ("raw/2025/1T2025.zip", make_zip([("1T2025.csv", ("\ufeff" + "\r\n".join(q1) + "\r\n").encode("utf-8"))])),
        ("raw/2025/2T2025.zip", make_zip([("2T2025.txt", ("\n".join(q2) + "\n").encode("latin-1"))])),
        ("raw/2025/3T2025.zip", make_zip([("3T2025.xlsx", make_xlsx(sheet))])),
    ])
    registry = registry_df(spark)
    lines = ingest.ingest(archives)
    consolidated = ledger.consolidate_lines(lines, registry)
    target = f"{tempfile.mkdtemp(prefix='golden-')}/consolidado_despesas.zip"
    exports.export_consolidated(consolidated, target)
    columns = {"CNPJ": "cnpj", "RazaoSocial": "razao_social", "Trimestre": "trimestre", "Ano": "ano",
               "ValorDespesas": "valor_despesas"}
    staging = files.read_zip_csv(spark, target, exports.CONSOLIDATED_MEMBER, columns)
    return {"lines": lines, "consolidated": consolidated, "staging": staging, "registry": registry}


def test_row_counts(golden):
    assert golden["lines"].count() == 16
    assert golden["consolidated"].count() == 15
    assert golden["consolidated"].where(F.col("cnpj").isNull()).collect()[0]["amount"] == Decimal("80.00")
    assert staging_facts(golden["staging"]).count() == 14
    assert validated_staging(golden["staging"]).count() == 10


def test_analyses(golden):
    facts = staging_facts(golden["staging"])
    growth = (agg.growth_by_name(facts).where(F.col("growth_percent").isNotNull())
              .select("legal_name", "growth_percent"))
    assert [tuple(r) for r in agg.top_by(growth, "growth_percent", "legal_name").collect()] == [
        ("ALFA", Decimal("100.00")), ("BETA", Decimal("33.33")), ("EPS", Decimal("-50.00"))]
    assert agg.count_names_above(facts).collect()[0]["operators"] == 2
