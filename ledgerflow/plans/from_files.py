"""Jobs that start from files as published: a folder of quarterly ZIP archives and
the registry file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.cnpj import normalize_cnpj
from ledgerflow.functions.money import AMOUNT
from ledgerflow.functions.periods import label_quarter, label_year
from ledgerflow.operators import aggregates as agg
from ledgerflow.plans import analytics, expenses, ingest, ledger, pipeline, warehouse
from ledgerflow.plans.quarterly import answers
from ledgerflow.session import run_dir
from ledgerflow.sinks import warehouse as wh
from ledgerflow.sources import archives as arc
from ledgerflow.sources.text_files import read_registry_file, text_encoding


def registry_rows(spark: SparkSession, registry_file: str) -> DataFrame:
    """The registry file's rows, whether it is UTF-8 or Latin-1."""
    return read_registry_file(spark, registry_file, text_encoding(spark, registry_file))


def found_archives(spark: SparkSession, archive_folder: str) -> DataFrame:
    """The ZIP archives below a folder; an error if there are none."""
    archives = arc.archive_files(spark, archive_folder)
    arc.scan_archives(archives)
    return archives


def expense_report(spark: SparkSession, archive_folder: str, registry_file: str) -> DataFrame:
    """Statistics per operator name and state, with all files the report exports."""
    stats, _counts = pipeline.run_expense_report(spark, found_archives(spark, archive_folder), registry_rows(spark, registry_file),
                                                 run_dir(spark, "expense_report"))
    return stats


def consolidated_facts(consolidated: DataFrame) -> DataFrame:
    """Consolidated rows that load as facts: with a quarter, a name and a tax id."""
    cnpj = normalize_cnpj("cnpj")
    return consolidated.where(F.col("period").isNotNull() & F.col("legal_name").isNotNull() & cnpj.isNotNull()).select(
        cnpj.alias("cnpj"), "legal_name", label_year("period").alias("year"), label_quarter("period").alias("quarter"),
        F.col("amount").cast(AMOUNT).alias("amount"))


def load_and_answer(spark: SparkSession, archive_folder: str, registry_file: str, target: str | None = None) -> DataFrame:
    """Load the warehouse from the files and answer its analytical questions.

    The tables are written below ``target`` (default: a new folder in shared
    storage).  The first stage that fails ends the job with its error.
    """
    root = target or run_dir(spark, "warehouse")
    registry = registry_rows(spark, registry_file)
    path = f"{run_dir(spark, 'consolidated')}/rows"
    ledger.consolidate_lines(ingest.ingest(found_archives(spark, archive_folder)), registry).write.parquet(path)
    consolidated = spark.read.parquet(path)
    warehouse.load_all(spark, root, warehouse.operator_rows(registry), consolidated_facts(consolidated),
                       ledger.expense_statistics(consolidated, registry))
    version = wh.newest_version(spark, root)
    facts = wh.read_table(spark, root, wh.CONSOLIDATED, version)
    return answers(analytics.fastest_growing(facts), expenses.largest_states(wh.read_table(spark, root, wh.AGGREGATED, version)),
                   agg.count_names_above(facts))
