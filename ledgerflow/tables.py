"""Names and readers for the input tables.

Every input is a Parquet table under one folder, named ``<table>.parquet``.
Readers take the folder as an argument; nothing here names a location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_LINES = "ledger_lines"
LEDGER_ARCHIVES = "ledger_archives"
OPERATOR_REGISTRY = "operator_registry"
LISTING_PAGES = "listing_pages"
EXPENSE_STAGING = "expense_staging"
REGISTRY_SNAPSHOTS = "registry_snapshots"

# The twenty text columns of the operator registry, in file order.
REGISTRY_COLUMNS = [
    "registro_operadora", "cnpj", "razao_social", "nome_fantasia", "modalidade",
    "logradouro", "numero", "complemento", "bairro", "cidade", "uf", "cep", "ddd",
    "telefone", "fax", "endereco_eletronico", "representante", "cargo_representante",
    "regiao_comercializacao", "data_registro_ans",
]

# Raw ledger line columns as unpacked from the quarterly files.
LEDGER_COLUMNS = [
    "source_file", "data", "reg_ans", "cd_conta_contabil", "descricao",
    "vl_saldo_inicial", "vl_saldo_final", "file_modified",
]

STAGING_COLUMNS = ["cnpj", "razao_social", "trimestre", "ano", "valor_despesas"]


def table_path(folder: str, name: str) -> str:
    """Path of ``<name>.parquet`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unpacked ledger lines."""
    return read_table(spark, folder, LEDGER_LINES)


def ledger_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive listing with the archives' bytes."""
    return read_table(spark, folder, LEDGER_ARCHIVES)


def operator_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Operator registry, all text."""
    return read_table(spark, folder, OPERATOR_REGISTRY)


def registry_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every publication of the operator registry, all text but its time."""
    return read_table(spark, folder, REGISTRY_SNAPSHOTS)


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored directory-listing pages of ledger mirrors."""
    return read_table(spark, folder, LISTING_PAGES)


def expense_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staged consolidated expenses, all text."""
    return read_table(spark, folder, EXPENSE_STAGING)
