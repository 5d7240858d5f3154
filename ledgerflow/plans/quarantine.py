"""Expense rows that validation discards, kept with what is wrong with them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.functions.cnpj import is_valid_cnpj, normalize_cnpj
from ledgerflow.functions.money import AMOUNT, parse_dot_money
from ledgerflow.functions.text import has_visible_char, nfc, visible_text
from ledgerflow.session import run_dir

log = logging.getLogger("ledgerflow")


def unique_cnpj_by_name(registry: DataFrame) -> DataFrame:
    """``name`` (evened out) and ``cnpj`` of the registry names with exactly one valid tax id."""
    known = (registry.select(visible_text(nfc("razao_social")).alias("name"), normalize_cnpj("cnpj").alias("cnpj"))
             .where(F.col("name").isNotNull() & is_valid_cnpj("cnpj")))
    return (known.groupBy("name").agg(F.min("cnpj").alias("cnpj"), F.max("cnpj").alias("highest"))
            .where("cnpj = highest").drop("highest"))


def rejected(staging: DataFrame, registry: DataFrame) -> DataFrame:
    """The staged rows that fail a quality rule, unchanged, with the ``reasons``.

    For a wrong tax id, ``likely_cnpj`` is the row's own once it is normalized
    (``found_by`` is ``format``), else the only valid one that the registry has
    for the name (``name``).  Amounts that are no number fail like null ones.
    """
    positive = F.coalesce(parse_dot_money("valor_despesas", AMOUNT, lenient=True) > 0, F.lit(False))
    rules = {"name": has_visible_char("razao_social"), "amount": positive, "cnpj": is_valid_cnpj("cnpj")}
    reasons = F.array_compact(F.array(*(F.when(~passed, name) for name, passed in rules.items())))
    own = normalize_cnpj("cnpj")
    failing = (staging.withColumn("reasons", reasons).where(F.size("reasons") > 0)
               .withColumn("own", F.when(F.array_contains("reasons", "cnpj") & is_valid_cnpj(own), own))
               .withColumn("wanted", F.when(F.array_contains("reasons", "cnpj") & F.col("own").isNull(),
                                            visible_text(nfc("razao_social")))))
    names = unique_cnpj_by_name(registry).select(F.col("name").alias("wanted"), F.col("cnpj").alias("named"))
    return failing.join(names, "wanted", "left").select(
        *staging.columns, "reasons", F.coalesce("own", "named").alias("likely_cnpj"),
        F.when(F.col("own").isNotNull(), "format").when(F.col("named").isNotNull(), "name").alias("found_by"))


def rejected_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Staged expenses that validation discards, with reasons and a likely tax id, written as a quarantine table."""
    path = f"{run_dir(spark, 'rejected_expenses')}/quarantine"
    rejected(tables.expense_staging(spark, folder), tables.operator_registry(spark, folder)).write.parquet(path)
    rows = spark.read.parquet(path)
    log.info("rejected expenses: %s", rows.count())
    return rows
