"""Operator registry jobs: text cleaning, CNPJ validation, deduplication and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.functions.cnpj import is_valid_cnpj, normalize_cnpj, pad_cnpj
from ledgerflow.functions.text import nfc
from ledgerflow.plans.sql_fragments import DEDUP_REGISTRY_CTE, normalized_cnpj, padded_cnpj, valid_cnpj


def normalize_text(registry: DataFrame) -> DataFrame:
    """Every column in Unicode NFC; nothing trimmed or re-cased."""
    return registry.select(*[nfc(c).alias(c) for c in registry.columns])


def normalize_registry_text(spark: SparkSession, folder: str) -> DataFrame:
    """The registry with every text column in NFC."""
    return normalize_text(tables.operator_registry(spark, folder))


def cnpj_forms(registry: DataFrame) -> DataFrame:
    """Per registry row: the raw CNPJ, its join form, its load form and validity."""
    return registry.select(
        "registro_operadora",
        F.col("cnpj").alias("raw"),
        normalize_cnpj("cnpj").alias("normalized"),
        pad_cnpj("cnpj").alias("padded"),
        is_valid_cnpj("cnpj").alias("valid"))


def registry_cnpj_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validity and normalized forms of every registry CNPJ."""
    return cnpj_forms(tables.operator_registry(spark, folder))


def duplicate_ids(registry: DataFrame) -> DataFrame:
    """Registry ids (exact text) on two or more rows, with their row count,
    distinct full rows (null equal to null) and distinct non-null CNPJs."""
    full_row = F.struct(*[F.col(c) for c in registry.columns])
    return (registry.groupBy("registro_operadora")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(full_row).alias("distinct_rows"),
                 F.count_distinct("cnpj").alias("cnpjs"))
            .where(F.col("rows") > 1))


def registry_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of registry ids that occur on more than one row."""
    return duplicate_ids(tables.operator_registry(spark, folder))


def operator_load_candidates(registry: DataFrame) -> DataFrame:
    """Registry rows the operators load considers: CNPJ and name present."""
    return (registry.where(F.col("cnpj").isNotNull() & F.col("razao_social").isNotNull())
            .withColumn("cnpj_norm", normalize_cnpj("cnpj")))


# Oracle SQL (DuckDB, input tables as views).

NORMALIZE_REGISTRY_TEXT_SQL = "SELECT " + ", ".join(
    f"nfc_normalize({c}) AS {c}" for c in tables.REGISTRY_COLUMNS) + " FROM operator_registry"

REGISTRY_CNPJ_VALIDATION_SQL = f"""SELECT registro_operadora, cnpj AS raw,
  {normalized_cnpj('cnpj')} AS normalized, {padded_cnpj('cnpj')} AS padded, {valid_cnpj('cnpj')} AS valid
FROM operator_registry"""

DEDUP_REGISTRY_BY_CNPJ_SQL = f"""WITH {DEDUP_REGISTRY_CTE}
SELECT cnpj, registro_operadora, razao_social, modalidade, uf FROM dedup"""

REGISTRY_DUPLICATE_IDS_SQL = """SELECT registro_operadora, count(*) AS rows,
  count(DISTINCT (""" + ", ".join(tables.REGISTRY_COLUMNS) + """)) AS distinct_rows,
  count(DISTINCT cnpj) AS cnpjs
FROM operator_registry GROUP BY registro_operadora HAVING count(*) > 1"""

_CANDIDATES = f"""candidates AS (SELECT *, {normalized_cnpj('cnpj')} AS cnpj_norm FROM operator_registry
  WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL)"""

OPERATOR_CONSTRAINT_AUDIT_SQL = f"""WITH {_CANDIDATES}
SELECT 'cnpj_not_null' AS rule, count(*) FILTER (WHERE cnpj_norm IS NULL) AS violations FROM candidates
UNION ALL SELECT 'cnpj_length', count(*) FILTER (WHERE length(cnpj_norm) > 14) FROM candidates
UNION ALL SELECT 'cnpj_unique', count(cnpj_norm) - count(DISTINCT cnpj_norm) FROM candidates
UNION ALL SELECT 'state_length', count(*) FILTER (WHERE length(uf) > 2) FROM candidates
UNION ALL SELECT 'registry_id_integer', count(*) FILTER (WHERE TRY_CAST(trim(registro_operadora) AS INTEGER) IS NULL)
  FROM candidates"""
