"""Archive reading: built archives with known content, and a brute-force
standard-library reader compared with the Spark job on the sample archives."""

from __future__ import annotations

import csv
import datetime
import io
import re
import unicodedata
import zipfile
from collections import Counter

import duckdb
import pytest

from ledgerflow.functions.text import normalize_header
from ledgerflow.plans import ingest as I
from ledgerflow.plans.archive_audit import audit_archives, inspect


def make_xlsx(rows: list[list]) -> bytes:
    """A minimal one-sheet workbook with inline strings and numbers."""
    def cell(ref, v):
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    body = []
    for r, row in enumerate(rows, start=1):
        cells = "".join(cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(row) if v is not None)
        body.append(f'<row r="{r}">{cells}</row>')
    sheet = ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/'
             f'spreadsheetml/2006/main"><sheetData>{"".join(body)}</sheetData></worksheet>')
    workbook = ('<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/'
                'spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/'
                'relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/'
            'package/2006/relationships"><Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/>'
            '</Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", workbook)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


class Stored(float):
    """A numeric workbook cell with the text that the file holds for it."""

    def __new__(cls, text: str):
        cell = super().__new__(cls, 0)
        cell.text = text
        return cell

    def __str__(self) -> str:
        return self.text


def comma_workbook(path: str) -> tuple[str, bytes]:
    """A path and an archive of two claims lines (made up) whose numbers are stored with a comma."""
    sheet = [["DATA", "REG ANS", "DSCONTA", "VL_SALDO_FINAL"],
             ["2024-04-01", Stored(" 1"), "Eventos", Stored("1.300,50")], ["2024-04-01", 2, "Sinistros", Stored("-0,50")]]
    return path, make_zip([("lines.xlsx", make_xlsx(sheet))])


def make_zip(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def archives_df(spark, items: list[tuple[str, bytes]]):
    t = datetime.datetime(2025, 5, 1)
    rows = [(p, t, len(c), bytearray(c)) for p, c in items]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


ACCENTED = "Eventos de interna\u00e7\u00e3o"


@pytest.fixture(scope="module")
def built(spark):
    # Ledger rows, ids and amounts made up for the test.
    utf8_bom = ("﻿DATA;REG ANS;DSCONTA;VL Saldo Final\r\n"
                f"2025-01-01;100001;{ACCENTED};1.000,00\r\n"
                "2025-01-01;100001;Receitas;9.999,99\r\n"
                '2025-01-01;100002;"SINISTROS; a liquidar";"2,50"\r\n'
                '2025-01-01;100005;"Eventos ""em aberto""\nsegunda linha";7,00\r\n').encode("utf-8")
    latin1 = (" vl_saldo_final ;Descricao;reg_ans;data\n"
              f"300,00;{ACCENTED};100002;2025-04-01\n"
              ";subeventos;100003;2025-04-01\n").encode("latin-1")
    nfd = unicodedata.normalize("NFD", ACCENTED)
    sheet = make_xlsx([["DATA", "Reg ANS", "DS_CONTA", "VL_SALDO_FINAL"],
                       ["2025-07-01", 100001, nfd, 3000.5],
                       ["2025-07-01", 100004, "sinistralidade", 10]])
    items = [
        ("raw/2025/1T2025.zip", make_zip([("note.pdf", b"%PDF"), ("1T2025.CSV", utf8_bom), ("old.csv", b"x")])),
        ("raw/2025/x_2T2025_v2.zip", make_zip([("2T2025.txt", latin1)])),
        ("raw/2025/3T2025.zip", make_zip([("3T2025.xlsx", sheet)])),
    ]
    return archives_df(spark, items)


def test_claims_lines_from_mixed_archives(built):
    rows = I.ingest(built).collect()
    got = Counter((r["reg_ans"], r["descricao"] or r["ds_conta"] or r["dsconta"], r["vl_saldo_final"], r["period"])
                  for r in rows)
    assert got == Counter({
        ("100001", ACCENTED, "1.000,00", "1T2025"),
        ("100002", "SINISTROS; a liquidar", "2,50", "1T2025"),
        ("100005", 'Eventos "em aberto"\nsegunda linha', "7,00", "1T2025"),
        ("100002", ACCENTED, "300,00", "2T2025"),
        ("100003", "subeventos", None, "2T2025"),
        ("100001", ACCENTED, "3000,5", "3T2025"),
    })
    assert all(r["year"] == r["period"][2:] for r in rows)


# ---------------------------------------------------------------- brute force


def brute_force_member(content: bytes):
    """(member, kind, size, encoding or None, header line or None, raw header cells)."""
    book = zipfile.ZipFile(io.BytesIO(content))
    info = next(i for i in book.infolist() if i.filename.lower().endswith((".csv", ".txt", ".xlsx")))
    data = book.read(info)
    if info.filename.lower().endswith(".xlsx"):
        from xml.etree import ElementTree as ET
        inner = zipfile.ZipFile(io.BytesIO(data))
        ns = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
        sheet = ET.fromstring(inner.read("xl/worksheets/sheet1.xml"))
        first = sheet.find(f"{ns}sheetData/{ns}row")
        cells = ["".join(t.text or "" for t in c.iter(f"{ns}t")) if c.get("t") == "inlineStr"
                 else c.find(f"{ns}v").text for c in first.iter(f"{ns}c")]
        return info.filename, "sheet", info.file_size, None, None, cells
    if data.startswith(b"\xef\xbb\xbf"):
        encoding = "utf-8-sig"
    else:
        try:
            data.decode("utf-8")
            encoding = "utf-8"
        except UnicodeDecodeError:
            encoding = "latin-1"
    try:
        text = data.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = data.decode("latin-1")
    header = text.split("\n", 1)[0].rstrip("\r")
    return info.filename, "text", info.file_size, encoding, header, next(csv.reader([header], delimiter=";"))


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_member_metadata_matches_brute_force(spark, request, scale):
    folder = request.getfixturevalue(scale)
    con = duckdb.connect()
    want = {p: brute_force_member(c) for p, c in
            con.execute(f"SELECT path, content FROM '{folder}/ledger_archives.parquet'").fetchall()}
    members = {r["path"]: r for r in I.zip_first_member(spark, folder).collect()}
    encodings = {r["path"]: r for r in I.csv_encoding_fallback(spark, folder).collect()}
    drift = {}
    for r in I.header_drift_report(spark, folder).collect():
        drift.setdefault(r["path"], []).append((r["position"], r["raw"], r["normalized"], r["is_description"]))
    assert set(members) == set(want)
    for path, (member, kind, size, encoding, header, raw) in want.items():
        assert (members[path]["member"], members[path]["kind"], members[path]["member_bytes"]) == (member, kind, size)
        if kind == "text":
            assert (encodings[path]["encoding"], encodings[path]["header"]) == (encoding, header)
        else:
            assert path not in encodings
        names = [normalize_header(h) for h in raw]
        desc = next(i for i, n in enumerate(names) if any(k in n for k in ("descricao", "ds_", "dsconta")))
        assert sorted(drift[path]) == [(i + 1, raw[i], names[i], i == desc) for i in range(len(raw))]


GOOD = b"data;reg_ans;descricao;vl_saldo_final\n"


@pytest.mark.parametrize("name,members,expected", [
    ("1T2025", [("a.csv", GOOD + b"2025-03-31;1;x;1,00\n;;;\n\n01/04/2025;1;x;\n2025-02-30;;;\n")], (3, 1, [])),
    ("notes", [("a.csv", GOOD + b"2025-03-31;1;x;1,00\n")], (1, None, ["no_period"])),
    ("1T2025", [("note.pdf", b"")], (None, None, ["no_member"])),
    ("1T2025", None, (None, None, ["unreadable"])),
    ("1T2025", [("a.xlsx", b"no workbook")], (None, None, ["unreadable"])),
    ("none", [("a.csv", b"data;data\n1;2\n")], (None, None, ["unreadable", "no_period"])),
    ("1T2025", [("a.csv", GOOD + b"1;2;3;4;5\n")], (None, None, ["unreadable"])),
    ("1T2025", [("a.csv", b"")], (0, 0, ["no_description", "no_id", "no_balance", "no_lines"])),
    ("1T2025", [("a.csv", GOOD)], (0, 0, ["no_lines"])),
    ("1T2025", [("a.txt", b"data;valor\n2025-01-01;2\n")], (1, 0, ["no_description", "no_id", "no_balance"])),
    ("1T2025", [("a.xlsx", make_xlsx([["data", "ds_conta", "reg_ans"], ["2024-12-31", "x", 1]]))], (1, 1, ["no_balance"])),
])
def test_archive_audit(name, members, expected):
    assert inspect(b"not a zip" if members is None else make_zip(members), "p", name if name[0].isdigit() else None) == expected


def test_audit_goes_on_past_bad_archives(spark):
    archives = archives_df(spark, [("q/1T2025.zip", b""), ("q/x.zip", make_zip([("a.csv", GOOD + b"2025-01-01;1;x;1\n")]))])
    assert {tuple(map(str, row)) for row in audit_archives(archives).collect()} == {
        ("q/1T2025.zip", "1T2025", "None", "None", "['unreadable']"), ("q/x.zip", "None", "1", "None", "['no_period']")}


def test_workbook_lines_with_comma_numbers(spark):
    rows = I.ingest(archives_df(spark, [comma_workbook("a/2T2024.zip")])).collect()
    assert {(r["reg_ans"], r["vl_saldo_final"], r["period"]) for r in rows} == {("1", "1300,5", "2T2024"), ("2", "-0,5", "2T2024")}
