"""Catalog tables bucketed by a key, so that joins and groupings on it need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

BUCKETS = 64


def save_bucketed(rows: DataFrame, table: str, key: str, path: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Replace the catalog table ``table`` with ``rows``, bucketed and sorted by ``key``; returns it.

    Tables that are joined need the same number of buckets.  Each bucket is
    written by one task, as one file: choose ``buckets`` so that one fits a
    task's memory.  ``path`` places the files outside the warehouse folder.
    """
    writer = rows.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
    (writer.option("path", path) if path else writer).saveAsTable(table)
    return rows.sparkSession.table(table)
