"""Jobs that run a stage of the flow with its side outputs: exported files,
Parquet tables and row counts.

Each ``run_*`` function writes below ``out_dir``, logs and returns its counts,
and returns the stage's rows.  Intermediate tables that feed several outputs
are written once to Parquet and read back, which also cuts the lineage.
Failures propagate, so a job stops at the first failing stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.functions.cnpj import normalize_cnpj
from ledgerflow.operators import aggregates as agg
from ledgerflow.operators.audit import stage_counts
from ledgerflow.operators.dedup import dedup_registry_by_cnpj
from ledgerflow.operators.filters import claims_lines
from ledgerflow.operators.joins import enrich_by_cnpj as join_registry
from ledgerflow.plans import exports, expenses, ingest, ledger
from ledgerflow.session import run_dir
from ledgerflow.sinks import files

log = logging.getLogger("ledgerflow")

ENRICHED_HEADER = exports.CONSOLIDATED_HEADER + ["RegistroANS", "Modalidade", "UF"]


def _persist(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _report(name: str, counts: dict) -> dict:
    log.info("%s: %s", name, counts)
    return counts


def run_consolidation(spark: SparkSession, lines: DataFrame, registry: DataFrame, out_dir: str):
    """Consolidate claims lines, write the ZIP export; returns (rows, counts)."""
    consolidated = _persist(ledger.consolidate_lines(lines, registry), f"{out_dir}/consolidated")
    written = exports.export_consolidated(consolidated, f"{out_dir}/consolidado_despesas.zip")
    return consolidated, _report("consolidated", {"consolidated": written})


def consolidated_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated expenses, exported as a ZIP and counted."""
    lines = ledger.with_period(claims_lines(tables.ledger_lines(spark, folder)))
    rows, _counts = run_consolidation(spark, lines, tables.operator_registry(spark, folder),
                                      run_dir(spark, "consolidated_expenses"))
    return rows


def validated_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Validated staged expenses, exported as a BOM CSV folder and counted."""
    out = run_dir(spark, "validated_expenses")
    rows = _persist(expenses.validated_expenses(spark, folder), f"{out}/validated")
    files.write_csv_folder(rows, f"{out}/despesas_validadas", exports.CONSOLIDATED_HEADER, bom=True)
    _report("validated", {"validated": rows.count()})
    return rows


def enrich_by_cnpj(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched expenses, exported as a BOM CSV folder; unmatched rows are counted."""
    rows = _persist(expenses.enrich_by_cnpj(spark, folder), f"{run_dir(spark, 'enrich_by_cnpj')}/enriched")
    out = run_dir(spark, "enrich_by_cnpj_export")
    files.write_csv_folder(rows, f"{out}/despesas_enriquecidas", ENRICHED_HEADER, bom=True)
    _report("enriched", {"unmatched": rows.where(F.col("registry_id").isNull()).count()})
    return rows


def aggregate_by_operator_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per-name, per-state statistics, exported as a BOM CSV and inside a ZIP."""
    stats = expenses.aggregate_by_operator_state(spark, folder)
    out = run_dir(spark, "aggregate_by_operator_state")
    exports.export_statistics(stats, f"{out}/despesas_agregadas.csv")
    files.write_zip_csv(stats, f"{out}/despesas_agregadas.zip", exports.STATISTICS_MEMBER,
                        exports.STATISTICS_HEADER, bom=True, order=agg.by_total())
    return stats


def identify_ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Identified ledger lines, exported as a CSV folder; unmatched lines counted."""
    rows = ledger.identify_ledger_lines(spark, folder)
    out = run_dir(spark, "identify_ledger_lines")
    persisted = _persist(rows, f"{out}/identified")
    files.write_csv_folder(persisted, f"{out}/csv", packed=True)
    _report("identified", {"unmatched": persisted.where(F.col("registro_operadora").isNull()).count()})
    return persisted


def ledger_expense_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger expense report, written as a Parquet table."""
    path = f"{run_dir(spark, 'ledger_expense_report')}/report"
    ledger.ledger_expense_report(spark, folder).write.mode("overwrite").parquet(path)
    return agg.sort_by_total(spark.read.parquet(path))


def ingest_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Claims lines of every archive, written as a BOM CSV folder and Parquet."""
    out = run_dir(spark, "ingest_ledgers")
    lines = _persist(ingest.ingest(tables.ledger_archives(spark, folder)).select(*ingest.LEDGER_OUTPUT),
                     f"{out}/lines")
    files.write_csv_folder(lines, f"{out}/despesas_normalizadas", bom=True, packed=True)
    return lines


def run_expense_report(spark: SparkSession, archives: DataFrame, registry: DataFrame, out_dir: str):
    """The whole flow from archives and registry; returns (statistics, counts).

    Writes the normalized ledger (a CSV folder with byte-order marks), the
    consolidated ZIP, the validated and enriched CSV folders, and the statistics CSV
    and ZIP; logs the row count of every stage.
    """
    lines = _persist(ingest.ingest(archives).select(*ingest.LEDGER_OUTPUT), f"{out_dir}/lines")
    files.write_csv_folder(lines, f"{out_dir}/despesas_normalizadas", bom=True, packed=True)
    consolidated, _ = run_consolidation(spark, lines, registry, out_dir)
    valid = ledger.validated_consolidated(consolidated)
    files.write_csv_folder(valid.select("cnpj", "legal_name", "period", "year", "amount"),
                           f"{out_dir}/despesas_validadas", exports.CONSOLIDATED_HEADER, bom=True)
    keyed = valid.withColumn("_key", normalize_cnpj("cnpj"))
    enriched = _persist(join_registry(keyed, dedup_registry_by_cnpj(registry), "_key").drop("_key"),
                        f"{out_dir}/enriched")
    files.write_csv_folder(enriched.select("cnpj", "legal_name", "period", "year", "amount",
                                           "registry_id", "modality", "state"),
                           f"{out_dir}/despesas_enriquecidas", ENRICHED_HEADER, bom=True)
    stats = _persist(agg.operator_state_stats(enriched, name="legal_name"), f"{out_dir}/statistics")
    ordered = agg.sort_by_total(stats)
    exports.export_statistics(ordered, f"{out_dir}/despesas_agregadas.csv")
    files.write_zip_csv(ordered, f"{out_dir}/despesas_agregadas.zip", exports.STATISTICS_MEMBER,
                        exports.STATISTICS_HEADER, bom=True, order=agg.by_total())
    ids = registry.select("registro_operadora").distinct()
    counts = {r["stage"]: r["rows"] for r in stage_counts({
        "claims_lines": lines,
        "consolidated": consolidated,
        "validated": valid,
        "unmatched_validated": enriched.where(F.col("registry_id").isNull()),
    }).collect()}
    per_id = lines.groupBy("reg_ans").agg(F.count("*").alias("n"))
    unmatched = per_id.join(ids, F.col("reg_ans") == F.col("registro_operadora"), "left_anti")
    counts["unmatched_lines"] = unmatched.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return ordered, _report("expense_report", counts)


def expense_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per operator name and state from the archives and registry."""
    stats, _counts = run_expense_report(spark, tables.ledger_archives(spark, folder),
                                        tables.operator_registry(spark, folder), run_dir(spark, "expense_report"))
    return stats


def expense_report_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole flow as one lazy plan, without side outputs: archives to
    sorted statistics per operator name and state."""
    registry = tables.operator_registry(spark, folder)
    lines = ingest.ingest(tables.ledger_archives(spark, folder))
    return ledger.expense_statistics(ledger.consolidate_lines(lines, registry), registry)
