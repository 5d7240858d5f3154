"""Jobs over the quarterly archives: listing, member audit, decoding and the
unpacked, claims-only ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.functions.periods import label_quarter, label_year, period_from_path
from ledgerflow.operators.latest import keep_latest
from ledgerflow.sources import archives as arc

LEDGER_OUTPUT = arc.KNOWN_COLUMNS + ["period", "year"]


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every ZIP archive with its size and time; fails when there is none."""
    return arc.scan_archives(tables.ledger_archives(spark, folder))


def zip_first_member(spark: SparkSession, folder: str) -> DataFrame:
    """The data member the ledger reader uses in each archive."""
    return arc.data_members(tables.ledger_archives(spark, folder))


def csv_encoding_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Per text data member: the encoding that decodes it and its header line."""
    members = arc.archive_members(tables.ledger_archives(spark, folder))
    return members.where(F.col("kind") == "text").select("path", "member", "encoding", "header")


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive and header column: raw text, normalized name, description flag."""
    return arc.header_columns(arc.archive_members(tables.ledger_archives(spark, folder)))


def xlsx_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every workbook's first sheet, with their row and header."""
    return arc.sheet_cells(tables.ledger_archives(spark, folder))


def archive_periods(archives: DataFrame) -> DataFrame:
    """Archives with the period in their file name, as label, year and quarter."""
    period = period_from_path("path")
    return (archives.select("path", "modification_time", period.alias("period"))
            .where(F.col("period").isNotNull())
            .select("path", "period", label_year("period").alias("year"),
                    label_quarter("period").alias("quarter"), "modification_time"))


def latest_archives(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Archives of the ``n`` newest quarters present in the listing."""
    return keep_latest(archive_periods(tables.ledger_archives(spark, folder)), n)


def ingest(archives: DataFrame, columns: list[str] | None = arc.KNOWN_COLUMNS) -> DataFrame:
    """Claims lines of every archive, tagged with period and year.

    With ``columns=None`` the output has every header found in the archives.
    """
    lines = arc.claims_lines(archives, columns)
    keep = [c for c in lines.columns if c not in ("_description", "archive_path")]
    return lines.select(*keep)


def ingest_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Unpacked, normalized claims lines of every quarterly archive."""
    return ingest(tables.ledger_archives(spark, folder)).select(*LEDGER_OUTPUT)


# Oracle SQL (DuckDB, input tables as views).

SCAN_ARCHIVES_SQL = "SELECT path, length, modification_time FROM ledger_archives WHERE suffix(path, '.zip')"

LATEST_ARCHIVES_SQL = """WITH tagged AS (
  SELECT path, nullif(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '([1-4]T[0-9]{4})', 1), '') AS period,
         modification_time FROM ledger_archives),
typed AS (SELECT path, period, CAST(substr(period, 3, 4) AS INTEGER) AS year,
                 CAST(substr(period, 1, 1) AS INTEGER) AS quarter, modification_time
          FROM tagged WHERE period IS NOT NULL),
kept AS (SELECT DISTINCT year, quarter FROM typed ORDER BY year DESC, quarter DESC LIMIT 3)
SELECT t.* FROM typed t JOIN kept USING (year, quarter)"""
