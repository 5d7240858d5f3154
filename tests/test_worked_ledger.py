"""Ledger, registry and warehouse jobs on a few rows made up for the test, worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerflow import tables
from ledgerflow.plans import filings, from_files, ledger, quarantine, registry, snapshots
from tests.test_archives import comma_workbook, make_zip

SP, RJ = "11222333000181", "11444777000161"
FEBRUARY, MAY, AUGUST = (datetime.datetime(2024, month, 1, 12) for month in (2, 5, 8))


def operator(number, cnpj, name, state, since=None):
    known = {"registro_operadora": number, "cnpj": cnpj, "razao_social": name, "uf": state, "data_registro_ans": since}
    return tuple(known.get(column) for column in tables.REGISTRY_COLUMNS)


REGISTRY = [operator("1", SP, "Alfa", "SP", "01/01/2020"), operator("1", SP, "Alfa", "SP", "01/01/2020"),
            operator("2", RJ, "Beta", "RJ", "2024-03-31"), operator("3", None, "Gama", "XXX")]
SNAPSHOTS = [(FEBRUARY, *operator("1", SP, "Alfa", "SP")), (FEBRUARY, *operator("2", RJ, "Beta", "RJ")),
             (MAY, *operator(" 1", "11.222.333/0001-81", "Alfa ", "sp")), (MAY, *operator("5", SP, "Eco", None)),
             (AUGUST, *operator("1", SP, "Alfa Nova", "SP")), (AUGUST, *operator("5", SP, "Eco", None)), (AUGUST, *operator("5", SP, "Eco", None))]
LINES = [("a/1T2024.zip", "1", "Eventos", "100,00"), ("a/1T2024.zip", "1", "Eventos", "100,00"), ("a/1T2024.zip", "1", "Evento", "50.25"),
         ("a/2T2024.zip", "2", "sinistro", "10,00"), ("a/2T2024.zip", "9", "evento", "7,00"), ("a/2T2024.zip", "1", "Receita", "999,00"),
         ("a/notes.zip", None, "evento", None)]
STAGED = [(SP, "Alfa", "1T2024", "2024", "100"), (SP, "Alfa", "2T2024", "2024", "300"), (SP, " ", "2T2024", "2024", "5"),
          (f"{SP}.0", "Alfa", "2T2024", "2024", "5"), ("123", "Beta ", "1T2024", "2024", "-1"), (None, "Nobody", "1T2024", "2024", None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("worked-ledger"))
    text = lambda names: ", ".join(f"{name} string" for name in names)
    lines = [(file, "2024-01-01", number, "41", description, "0,00", amount, MAY) for file, number, description, amount in LINES]
    for name, rows, schema in (
            ("operator_registry", REGISTRY, text(tables.REGISTRY_COLUMNS)), ("expense_staging", STAGED, text(tables.STAGING_COLUMNS)),
            ("registry_snapshots", SNAPSHOTS, "published_at timestamp, " + text(tables.REGISTRY_COLUMNS)),
            ("ledger_lines", lines, text(tables.LEDGER_COLUMNS[:-1]) + ", file_modified timestamp")):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def rows_of(frame):
    plain = lambda value: float(value) if isinstance(value, Decimal) else value
    return {tuple(map(plain, row)) for row in frame.collect()}


def test_overstatement(spark, folder):
    assert rows_of(filings.expense_overstatement(spark, folder)) == {
        ("1", "1T2024", 10450.0, 5225.0, 100.0, 4974.75, 150.25), ("2", "2T2024", 10.0, 0.0, 0.0, 0.0, 10.0),
        ("9", "2T2024", 7.0, 0.0, 0.0, 0.0, 7.0), (None, None, 0.0, 0.0, 0.0, 0.0, 0.0)}


def test_missing_filings(spark, folder):
    assert rows_of(filings.missing_filings(spark, folder)) == {
        ("2", "1T2024", 2024, 1, "2T2024"), ("3", "1T2024", 2024, 1, None), ("3", "2T2024", 2024, 2, None)}


def test_registry_changes(spark, folder):
    found = snapshots.registry_changes(spark, folder)
    assert rows_of(found.drop("old_published_at", "new_published_at")) == {
        ("2", "removed", RJ, None, "Beta", None, "RJ", None), ("5", "added", None, SP, None, "Eco", None, None),
        ("1", "changed", SP, SP, "Alfa", "Alfa Nova", "SP", "SP")}
    single = tables.registry_snapshots(spark, folder).where("month(published_at) = 2")
    assert snapshots.snapshot_changes(single).count() == 0


def test_expenses_as_registered(spark, folder):
    assert rows_of(snapshots.expenses_as_registered(spark, folder)) == {
        ("1", "1T2024", SP, "Alfa", "SP", 5225.0), ("2", "2T2024", RJ, "Beta", "RJ", 10.0),
        ("9", "2T2024", None, None, None, 7.0), (None, None, None, None, None, 0.0)}


def test_rejected_expenses(spark, folder):
    found = {tuple(row[:2]): (row.reasons, row.likely_cnpj, row.found_by) for row in quarantine.rejected_expenses(spark, folder).collect()}
    assert found == {(SP, " "): (["name"], None, None), (f"{SP}.0", "Alfa"): (["cnpj"], SP, "format"),
                     ("123", "Beta "): (["amount", "cnpj"], RJ, "name"), (None, "Nobody"): (["amount", "cnpj"], None, None)}


def test_stage_counts_and_unmatched_ids(spark, folder):
    assert rows_of(ledger.stage_metrics(spark, folder)) == {
        ("claims_lines", 6), ("unmatched_lines", 2), ("consolidated", 4), ("validated", 2), ("unmatched_validated", 0)}
    assert rows_of(ledger.unmatched_registry_ids(spark, folder)) == {("9", 1, 1, 7.0), (None, 1, 0, 0.0)}


def test_newest_quarter_is_kept_where_lines_are_read(spark, folder):
    newest = ledger.latest_quarter_lines(spark, folder, n=1)
    assert rows_of(newest.select("reg_ans", "vl_saldo_final", "period")) == {
        ("2", "10,00", "2T2024"), ("9", "7,00", "2T2024"), ("1", "999,00", "2T2024")}
    assert newest._jdf.queryExecution().executedPlan().toString().count("Scan parquet") <= 2 * 2  # initial and final plan


@pytest.fixture(scope="module")
def published(tmp_path_factory):
    """Archives of two quarters and a registry file in Latin-1, made up for the test."""
    path = tmp_path_factory.mktemp("published")
    for name, lines in (("1T2024", ["1;Eventos;100,00"]), ("2T2024", ["1;Eventos;300,00", "2;Sinistros;50,00", "2;Receitas;8,00"])):
        body = "\n".join(["REG_ANS;DESCRICAO;VL_SALDO_FINAL", *lines, ""]).encode()
        (path / f"{name}.zip").write_bytes(make_zip([(f"{name}.csv", body)]))
    (path / "notes.txt").write_text("not an archive")
    rows = [tables.REGISTRY_COLUMNS, operator("1", SP, "São João", "SP"), operator("2", RJ, "Beta", "RJ")]
    registry_file = tmp_path_factory.mktemp("registry") / "operators.csv"
    registry_file.write_bytes("\n".join(";".join(value or "" for value in row) for row in rows).encode("latin-1"))
    return str(path), str(registry_file)


def test_report_from_published_files(spark, published):
    found = [tuple(row) for row in from_files.expense_report(spark, *published).collect()]
    assert found == [("São João", "SP", Decimal("400.00"), Decimal("200.00"), Decimal("141.42")), ("Beta", "RJ", Decimal("50.00"), Decimal("50.00"), None)]


@pytest.fixture(scope="module")
def with_workbook(published, tmp_path_factory):
    """The first quarter as published and, for the second, a workbook that stores its numbers with a comma."""
    path = tmp_path_factory.mktemp("with-workbook")
    (path / "1T2024.zip").write_bytes((Path(published[0]) / "1T2024.zip").read_bytes())
    name, content = comma_workbook("2T2024.zip")
    (path / name).write_bytes(content)
    return str(path), published[1]


def test_report_with_comma_workbook(spark, with_workbook):
    found = [tuple(row) for row in from_files.expense_report(spark, *with_workbook).collect()]
    assert found == [("São João", "SP", Decimal("1400.50"), Decimal("700.25"), Decimal("848.88"))]
