"""Typed rows from the staged consolidated export (all text).

``staging_facts`` gives the rows the fact-table load accepts; the analytical
queries read those.  ``validated_staging`` applies the three quality rules to
the staged rows directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.cnpj import normalize_cnpj
from ledgerflow.functions.money import AMOUNT, parse_dot_money
from ledgerflow.functions.periods import is_exact_label, label_quarter, label_year
from ledgerflow.operators.filters import passes_quality


def fact_conditions(staging: DataFrame):
    """Conditions a staged row must meet to load as a fact, by name."""
    return {
        "null_amount": F.col("valor_despesas").isNull(),
        "bad_period": ~F.coalesce(is_exact_label("trimestre"), F.lit(False)),
        "null_name": F.col("razao_social").isNull(),
        "null_cnpj": normalize_cnpj("cnpj").isNull(),
    }


def staging_facts(staging: DataFrame, lenient: bool = False) -> DataFrame:
    """Staged rows that load as facts: non-null amount, an exact period label,
    a non-null name and a CNPJ that normalizes.  Columns bind by name.

    Output: ``cnpj`` (normalized), ``legal_name`` (unchanged), ``year`` and
    ``quarter`` from the label (``ano`` is ignored) and ``amount`` rounded half
    away from zero to cents.
    """
    cnpj = normalize_cnpj("cnpj")
    return (staging
            .where(F.col("valor_despesas").isNotNull()
                   & is_exact_label("trimestre")
                   & F.col("razao_social").isNotNull()
                   & cnpj.isNotNull())
            .select(cnpj.alias("cnpj"),
                    F.col("razao_social").alias("legal_name"),
                    label_year("trimestre").alias("year"),
                    label_quarter("trimestre").alias("quarter"),
                    parse_dot_money("valor_despesas", AMOUNT, lenient).alias("amount")))


def validated_staging(staging: DataFrame, lenient: bool = False) -> DataFrame:
    """Staged rows passing the quality rules; text passes through untouched and
    ``amount`` is the parsed value.  Repeated rows stay."""
    parsed = staging.withColumn("amount", parse_dot_money("valor_despesas", AMOUNT, lenient))
    return (parsed.where(passes_quality("razao_social", "amount", "cnpj"))
            .select("cnpj", "razao_social", "trimestre", "ano", "amount"))
