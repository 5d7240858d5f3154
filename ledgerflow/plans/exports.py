"""File exports of the flow and their read-back.

Exports land below the job's run folder in the shared storage named by
``spark.checkpoint.dir`` unless a target is given.  Each returns the exported
file read back as text, which is what a consumer of the file sees.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.plans import expenses, ledger
from ledgerflow.plans.sql_fragments import AGGREGATED_CTE, CONSOLIDATED_CTE
from ledgerflow.operators import aggregates as agg
from ledgerflow.operators.filters import claims_lines
from ledgerflow.operators.joins import identify_lines
from ledgerflow.session import run_dir
from ledgerflow.sinks import deliveries, files
from ledgerflow.sources.text_files import MISSING_TOKENS, missing_tokens_to_null, read_by_header

log = logging.getLogger("ledgerflow")

# Export headers of the consolidated and per-state statistics files.
CONSOLIDATED_HEADER = ["CNPJ", "RazaoSocial", "Trimestre", "Ano", "ValorDespesas"]
STATISTICS_HEADER = ["RazaoSocial", "UF", "TotalDespesas", "MediaTrimestral", "DesvioPadrao"]
CONSOLIDATED_MEMBER = "consolidado_despesas.csv"
STATISTICS_MEMBER = "despesas_agregadas.csv"


def export_statistics(stats: DataFrame, target: str) -> int:
    """Write sorted per-name, per-state statistics as a BOM CSV; returns rows."""
    return files.write_csv_file(stats, target, STATISTICS_HEADER, bom=True, order=agg.by_total())


def export_statistics_parts(stats: DataFrame, target: str) -> None:
    """The same content as a folder of CSV files, written side by side.

    Names sort in the order of the rows, for statistics too large for one file.
    """
    ranged = stats.repartitionByRange(*agg.by_total()).sortWithinPartitions(*agg.by_total())
    files.write_csv_folder(ranged, target, STATISTICS_HEADER, bom=True)


def csv_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the operator/state statistics as CSV and return the file's rows."""
    target = target or f"{run_dir(spark, 'csv_export')}/despesas_agregadas.csv"
    export_statistics(expenses.aggregate_by_operator_state(spark, folder), target)
    return read_by_header(spark, target, {h: h for h in STATISTICS_HEADER})


def export_consolidated(consolidated: DataFrame, target: str) -> int:
    """Write consolidated expenses as a deflated ZIP with one BOM CSV member."""
    return files.write_zip_csv(consolidated.select("cnpj", "legal_name", "period", "year", "amount"),
                               target, CONSOLIDATED_MEMBER, CONSOLIDATED_HEADER, bom=True)


def compressed_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export consolidated expenses as a ZIP and return its member's rows."""
    target = target or f"{run_dir(spark, 'compressed_export')}/consolidado_despesas.zip"
    export_consolidated(ledger.consolidated(spark, folder), target)
    return files.read_zip_csv(spark, target, CONSOLIDATED_MEMBER, {h: h for h in CONSOLIDATED_HEADER})


ENRICHED_MEMBER = "despesas_enriquecidas.csv"
ENRICHED_COLUMNS = ["source_file", "data", "reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_inicial", "vl_saldo_final",
                    "period", "year", "registro_operadora", "cnpj", "razao_social"]


def claims_archive_export(spark: SparkSession, folder: str, target: str | None = None,
                          most_rows: int = deliveries.MOST_ROWS) -> DataFrame:
    """Deliver the identified claims lines as ZIP archives per quarter and return what the delivery holds."""
    root = target or f"{run_dir(spark, 'claims_archives')}"
    claims = ledger.with_period(claims_lines(tables.ledger_lines(spark, folder)))
    identified = identify_lines(claims, tables.operator_registry(spark, folder)).select(*ENRICHED_COLUMNS)
    manifest = deliveries.write_delivery(identified, root, ENRICHED_MEMBER, "period", most_rows=most_rows)
    log.info("delivered archives and rows: %s", manifest.agg(F.count("*"), F.sum("rows")).first())
    return deliveries.read_delivery(spark, root, ENRICHED_MEMBER, {name: name for name in ENRICHED_COLUMNS})


def csv_all_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Staged consolidated expenses as text, missing-value tokens as null."""
    return missing_tokens_to_null(tables.expense_staging(spark, folder))


# Oracle SQL (DuckDB, input tables as views): the exported files read back as text.

CSV_EXPORT_SQL = f"""WITH {AGGREGATED_CTE}
SELECT legal_name AS RazaoSocial, state AS UF, CAST(total AS VARCHAR) AS TotalDespesas,
       CAST(mean AS VARCHAR) AS MediaTrimestral, CAST(stddev AS VARCHAR) AS DesvioPadrao
FROM aggregated"""

COMPRESSED_EXPORT_SQL = f"""WITH {CONSOLIDATED_CTE}
SELECT cnpj AS CNPJ, legal_name AS RazaoSocial, period AS Trimestre, year AS Ano,
       CAST(amount AS VARCHAR) AS ValorDespesas
FROM consolidated"""

CSV_ALL_STRINGS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN (" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    + f") THEN NULL ELSE {c} END AS {c}" for c in tables.STAGING_COLUMNS) + " FROM expense_staging"
