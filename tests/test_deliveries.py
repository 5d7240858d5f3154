"""Deliveries of many archives: what is written, published and read back."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.plans import exports, ledger
from ledgerflow.sinks import deliveries, files

COLUMNS = {"a": "a", "b": "b", "period": "period"}


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows with odd text; one group holds most of them."""
    odd = ["x", "", None, " padded ", 'a "quoted", one', "two\nlines\r\n", "é", "null", "007"]
    return spark.createDataFrame([(odd[i % 9], str(i), "1T2024" if i % 7 else odd[i % 5]) for i in range(3_000)], "a string, b string, period string")


def test_round_trip_with_manifest(spark, rows):
    root = tempfile.mkdtemp(prefix="delivery-")
    written = deliveries.write_delivery(rows.repartition(5), root, "rows.csv", "period", most_rows=400, notes={"note.txt": "read me"})
    back = deliveries.read_delivery(spark, root, "rows.csv", COLUMNS)
    assert Counter(map(tuple, back.drop("archive").collect())) == Counter(map(tuple, rows.collect()))
    manifest = {row.archive: row for row in deliveries.read_manifest(spark, root).collect()}
    assert manifest == {row.archive: row for row in written.collect()}
    assert Counter(row.archive for row in back.collect()) == Counter({name: row.rows for name, row in manifest.items()})
    assert max(row.rows for row in manifest.values()) <= 400
    per_archive = back.groupBy("archive").agg(F.count_distinct("period").alias("n"), F.count_if(F.col("period").isNull()).alias("nulls"), F.count("*").alias("rows"))
    assert per_archive.where("n > 1 or (nulls > 0 and nulls < rows)").count() == 0
    folder = next(entry.path for entry in os.scandir(root) if entry.name.startswith("delivery-"))
    with zipfile.ZipFile(os.path.join(folder, next(iter(manifest)))) as book:
        assert sorted(book.namelist()) == ["note.txt", "rows.csv"]
        assert book.getinfo("rows.csv").compress_type == zipfile.ZIP_DEFLATED
        assert book.read("rows.csv").startswith(b"\xef\xbb\xbfa,b,period\n")


def test_unlisted_archives_and_unfinished_deliveries_are_not_read(spark, rows, monkeypatch):
    root = tempfile.mkdtemp(prefix="delivery-")
    deliveries.write_delivery(rows.limit(10), root, "rows.csv", "period")
    folder = next(entry.path for entry in os.scandir(root) if entry.name.startswith("delivery-"))
    files.write_zip_csv(rows.limit(3), f"{folder}/left-by-a-lost-task.zip", "rows.csv")
    monkeypatch.setattr(deliveries, "publish_version", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        deliveries.write_delivery(rows, root, "rows.csv", "period")
    assert deliveries.read_delivery(spark, root, "rows.csv", COLUMNS).count() == 10


def test_empty_delivery(spark, rows):
    root = tempfile.mkdtemp(prefix="delivery-")
    with pytest.raises(FileNotFoundError):
        deliveries.read_manifest(spark, root)
    deliveries.write_delivery(rows.limit(0), root, "rows.csv", "period")
    assert deliveries.read_delivery(spark, root, "rows.csv", COLUMNS).count() == 0


def test_members_are_read_in_blocks(monkeypatch):
    monkeypatch.setattr(files, "READ_BLOCK", 1 << 12)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as book:
        book.writestr("rows.csv", "﻿n,text\n" + "".join(f'{i},"line\n{i}"\n' for i in range(5_000)))
    batches = list(files.member_batches(packed, "rows.csv", ["text", "n"]))
    assert len(batches) > 10 and max(batch.nbytes for batch in batches) < 1 << 14
    assert [n for batch in batches for n in batch.column(1).to_pylist()] == [str(i) for i in range(5_000)]


def test_claims_lines_are_delivered(spark, small):
    back = exports.claims_archive_export(spark, small, most_rows=500)
    claims = ledger.claims_lines(spark, small)
    registered = tables.operator_registry(spark, small).groupBy(F.col("registro_operadora").alias("reg_ans")).count()
    expected = claims.join(registered, "reg_ans", "left").agg(F.sum(F.coalesce("count", F.lit(1)))).first()[0]
    assert back.count() == expected
    assert back.groupBy("archive").count().where("count > 500").count() == 0
