"""Check quarterly archives before they are ingested."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerflow import tables
from ledgerflow.functions.periods import period_from_path
from ledgerflow.functions.text import description_column
from ledgerflow.session import ship_package
from ledgerflow.sources import archives as arc

# A line's reference date, year or day first.
LINE_DATE = re.compile(r"(\d{4})-(\d\d)-(\d\d)|(\d\d)/(\d\d)/(\d{4})", re.ASCII)
REQUIRED = {"no_id": "reg_ans", "no_balance": "vl_saldo_final"}


def quarter_of(text: str) -> str | None:
    """The period label of a date; None for other text."""
    found = LINE_DATE.fullmatch(text)
    if not found:
        return None
    year, month, day, first, second, last = (int(part or 0) for part in found.groups())
    try:
        day = date(year or last, month or second, day or first)
    except ValueError:
        return None
    return f"{(day.month + 2) // 3}T{day.year:04}"


def inspect(content: bytes, path: str, period: str | None) -> tuple[int | None, int | None, list[str]]:
    """Lines with any value, lines dated outside ``period``, and what is wrong with an archive."""
    nameless = [] if period else ["no_period"]
    lines = off_period = 0
    headers: list[str] = []
    try:
        for part in arc.member_parts(content, path):
            headers = list(part)
            if not headers:
                continue
            filled = pa.table(part).filter(reduce(pc.or_, map(pc.is_valid, part.values())))
            lines += filled.num_rows
            if "data" in headers and period:
                dates = ((row["values"], row["counts"]) for row in filled["data"].value_counts().to_pylist() if row["values"])
                off_period += sum(n for text, n in dates if (quarter_of(text) or period) != period)
    except arc.NoMember:
        return None, None, ["no_member", *nameless]
    except Exception:  # whatever fails here would stop the ingest as well
        return None, None, ["unreadable", *nameless]
    problems = ([] if description_column(headers) else ["no_description"]) + [name for name, column in REQUIRED.items() if column not in headers]
    return lines, off_period if period else None, problems + ([] if lines else ["no_lines"]) + nameless


def audit_archives(archives: DataFrame) -> DataFrame:
    """One row per archive (``path``, ``content``): ``period``, ``lines``, ``off_period`` and ``problems``.

    ``problems`` names what would stop or distort an ingest: ``unreadable``,
    ``no_member``, ``no_description``, ``no_id``, ``no_balance``, ``no_lines``
    and ``no_period``, in this order.  ``off_period`` counts lines dated outside
    the archive's quarter.  Archives that fail do not stop the others.
    """
    ship_package(archives.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, period, content in zip(*(column.to_pylist() for column in batch.columns)):
                lines, off_period, problems = inspect(content, path, period)
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([period], pa.string()), pa.array([lines], pa.int64()),
                                                  pa.array([off_period], pa.int64()), pa.array([problems], pa.list_(pa.string()))],
                                                 ["path", "period", "lines", "off_period", "problems"])

    rows = arc.spread(archives.select("path", period_from_path("path").alias("period"), "content"))
    return rows.mapInArrow(run, "path string, period string, lines long, off_period long, problems array<string>")


def archive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What would stop or distort the ingest of each quarterly archive."""
    return audit_archives(tables.ledger_archives(spark, folder))
