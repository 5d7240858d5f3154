"""Byte-level format of the exports: byte-order mark, header, plain decimals,
quoting, null versus empty, a single ZIP member, overwrite."""

from __future__ import annotations

import os
import tempfile
import zipfile
from decimal import Decimal

import pyarrow as pa

from ledgerflow.operators.aggregates import by_total
from ledgerflow.plans import exports
from ledgerflow.sinks import files


def sample(spark):
    # Names and amounts made up for the test.
    rows = [("A, B", "SP", Decimal("1234.50"), Decimal("0.05"), None),
            ('Quote "Q"', "", Decimal("100000000.00"), Decimal("-1.00"), Decimal("0.00")),
            ("line\nbreak", None, Decimal("0.00"), Decimal("0.01"), Decimal("12.30"))]
    return spark.createDataFrame(rows, "legal_name string, state string, total decimal(18,2), mean decimal(18,2), stddev decimal(18,2)")


EXPECTED = ('\ufeffRazaoSocial,UF,TotalDespesas,MediaTrimestral,DesvioPadrao\n'
            '"Quote ""Q""","",100000000.00,-1.00,0.00\n'
            '"A, B",SP,1234.50,0.05,\n'
            '"line\nbreak",,0.00,0.01,12.30\n')


def test_csv_file_bytes_and_overwrite(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="export-"), "stats.csv")
    with open(target, "w") as fh:
        fh.write("old content that must disappear\n" * 10)
    assert exports.export_statistics(sample(spark), target) == 3
    with open(target, "rb") as fh:
        assert fh.read().decode("utf-8") == EXPECTED
    assert not [f for f in os.listdir(os.path.dirname(target)) if "attempt" in f]


def test_zip_has_one_deflated_member(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="export-"), "stats.zip")
    files.write_zip_csv(sample(spark), target, "despesas.csv", exports.STATISTICS_HEADER, order=by_total())
    with zipfile.ZipFile(target) as book:
        infos = book.infolist()
        assert [i.filename for i in infos] == ["despesas.csv"]
        assert infos[0].compress_type == zipfile.ZIP_DEFLATED
        assert book.read("despesas.csv").decode("utf-8") == EXPECTED


def test_csv_read_back_keeps_null_and_empty(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="export-"), "stats.csv")
    exports.export_statistics(sample(spark), target)
    back = files.read_csv_text(spark, target).collect()
    assert [r["UF"] for r in back] == ["", "SP", None]
    assert [r["DesvioPadrao"] for r in back] == ["0.00", None, "12.30"]


def test_empty_results_replace_old_exports(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    none = sample(spark).where("false")
    for _ in range(2):
        assert exports.export_statistics(none, f"{folder}/stats.csv") == 0
        files.write_zip_csv(none, f"{folder}/stats.zip", "stats.csv", exports.STATISTICS_HEADER)
    with open(f"{folder}/stats.csv", encoding="utf-8-sig") as fh:
        assert fh.read() == ",".join(exports.STATISTICS_HEADER) + "\n"
    with zipfile.ZipFile(f"{folder}/stats.zip") as book:
        assert book.read("stats.csv").decode("utf-8-sig") == ",".join(exports.STATISTICS_HEADER) + "\n"


def test_statistics_in_parts_hold_the_same_rows_in_order(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    exports.export_statistics(sample(spark), f"{folder}/one.csv")
    exports.export_statistics_parts(sample(spark), f"{folder}/parts")
    one = open(f"{folder}/one.csv", encoding="utf-8-sig").read().splitlines()
    lines = []
    for name in sorted(entry for entry in os.listdir(f"{folder}/parts") if entry.endswith(".csv")):
        header, *rows = open(f"{folder}/parts/{name}", encoding="utf-8-sig").read().splitlines()
        assert header == one[0]
        lines += rows
    assert lines == one[1:]


def test_lines_as_compressed_csv_parts(spark):
    folder = f"{tempfile.mkdtemp(prefix='export-')}/lines"
    rows = sample(spark).select("legal_name", "state")
    files.write_csv_folder(rows, folder, packed=True)
    parts = [name for name in os.listdir(folder) if name.startswith("part-")]
    assert parts and all(name.endswith(".csv.gz") for name in parts)
    assert sorted(map(str, files.read_csv_text(spark, folder).collect())) == sorted(map(str, rows.collect()))


def test_csv_lines_of_whole_columns():
    texts = ["x", "", None, " padded ", 'a "quoted", one', "two\nlines\r\n", "é", "\n"]
    batch = pa.RecordBatch.from_pydict({"a": texts, "n": [None, *range(7)], "b": texts[::-1]})
    expected = [",".join(map(files.csv_field, row)) + "\n" for row in zip(*(column.to_pylist() for column in batch.columns))]
    assert list(files.csv_lines(iter([batch, batch.slice(2, 3), batch.slice(0, 0)]))) == expected + expected[2:5]
