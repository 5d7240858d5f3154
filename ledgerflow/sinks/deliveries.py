"""Deliveries: a table as many ZIP archives, with a manifest that lists them.

Tasks write archives side by side, each with rows of one group and a bounded
number of them.  A task that runs again writes under new names, and the
manifest lists only what finished tasks report.  A delivery is published once
its manifest is written; until then readers see the one before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.joins import bounded_broadcast
from ledgerflow.session import ship_package, stored
from ledgerflow.sinks import files
from ledgerflow.sinks.versions import newest_version, publish_version

MOST_ROWS = 100_000
GROUP = "_delivery_group"
MANIFEST = "manifest.csv"
MANIFEST_COLUMNS = ["archive", "group", "rows"]


def pieces(batches: Iterator[pa.RecordBatch], most_rows: int) -> Iterator[tuple[str | None, pa.RecordBatch, bool]]:
    """Cut sorted rows where their last column, the group, changes or an archive is full: group, rows, whether an archive starts."""
    current, free = None, 0
    for batch in batches:
        groups, start = batch.column(batch.num_columns - 1).to_pylist(), 0
        while start < len(groups):
            begins = not free or groups[start] != current
            if begins:
                current, free = groups[start], most_rows
            end = start
            while end < len(groups) and end - start < free and groups[end] == current:
                end += 1
            yield current, batch.slice(start, end - start), begins
            free -= end - start
            start = end


def write_delivery(rows: DataFrame, root: str, member: str, group: str, header: list[str] | None = None,
                   most_rows: int = MOST_ROWS, notes: dict[str, str] | None = None) -> DataFrame:
    """Write ``rows`` below ``root`` as a new delivery and publish it; returns its manifest.

    Every archive holds one CSV ``member`` with at most ``most_rows`` rows of
    one value of ``group`` (null is a value), and the texts of ``notes`` by
    name.  A group that holds much of the table is split over tasks.
    """
    ship_package(rows.sparkSession)
    folder = f"delivery-{uuid.uuid4().hex}"
    target, names, columns = f"{root}/{folder}", list(header or rows.columns), len(rows.columns)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, archive = [], None
        for value, part, begins in pieces(batches, most_rows):
            if begins:
                if archive:
                    archive.close()
                name = f"{value or 'none'}-{uuid.uuid4().hex[:12]}.zip".replace("/", "_")
                archive = files.ZipCsv(f"{target}/{name}", member, names, notes)
                done.append([name, value, 0])
            archive.write(part.select(range(columns)))
            done[-1][2] += part.num_rows
        if archive:
            archive.close()
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))],
                                         MANIFEST_COLUMNS)

    grouped = rows.withColumn(GROUP, F.col(group).cast("string")).hint("rebalance", GROUP)
    manifest = stored(grouped.sortWithinPartitions(GROUP).mapInArrow(write, "archive string, group string, rows long"), "manifest")
    files.write_csv_file(manifest, f"{target}/{MANIFEST}", order=[F.col("group"), F.col("archive")])
    publish_version(rows.sparkSession, root, folder)
    return manifest


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """``archive``, ``group`` and ``rows`` of every archive of the newest delivery."""
    text = files.read_csv_text(spark, f"{_newest(spark, root)}/{MANIFEST}")
    return text.select("archive", "group", F.col("rows").cast("long").alias("rows"))


def read_delivery(spark: SparkSession, root: str, member: str, columns: dict[str, str]) -> DataFrame:
    """All rows of the newest delivery: ``archive``, then ``columns`` (names in the file to names here), as text."""
    folder = _newest(spark, root)
    found = files.zip_files(spark, folder).withColumn("archive", F.element_at(F.split("path", "/"), -1))
    listed = bounded_broadcast(read_manifest(spark, root).select("archive"))
    return files.read_zip_members(found.join(listed, "archive", "left_semi"), member, columns, keep=["archive"])


def _newest(spark: SparkSession, root: str) -> str:
    version = newest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"{root}: nothing delivered yet")
    return f"{root}/{version[1]}"
