"""Compare the staged expenses with those the ledgers give now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.functions.cnpj import normalize_cnpj
from ledgerflow.functions.money import TOTAL, parse_dot_money
from ledgerflow.plans import ledger
from ledgerflow.plans.sql_fragments import CONSOLIDATED_CTE, normalized_cnpj


def disagreements(consolidated: DataFrame, staging: DataFrame) -> DataFrame:
    """Tax ids and periods that one side lacks or whose sums differ.

    ``ledger_amount`` or ``staged_amount`` is null on a side without the pair;
    a missing tax id or period is a value like any other.  Both sides are
    summed in one grouping, which needs no join and keeps nulls together.
    """
    missing = F.lit(None).cast(TOTAL)
    ledgers = consolidated.select(normalize_cnpj("cnpj").alias("cnpj"), "period", F.col("amount").cast(TOTAL).alias("ledger"), missing.alias("staged"))
    amount = F.coalesce(parse_dot_money("valor_despesas", TOTAL, lenient=True), F.lit(0)).cast(TOTAL)
    staged = staging.select(normalize_cnpj("cnpj").alias("cnpj"), F.col("trimestre").alias("period"), missing.alias("ledger"), amount.alias("staged"))
    sums = ledgers.unionByName(staged).groupBy("cnpj", "period").agg(
        F.sum("ledger").cast(TOTAL).alias("ledger_amount"), F.sum("staged").cast(TOTAL).alias("staged_amount"))
    difference = F.coalesce("ledger_amount", F.lit(0)) - F.coalesce("staged_amount", F.lit(0))
    return (sums.where(~F.col("ledger_amount").eqNullSafe(F.col("staged_amount")))
            .withColumn("difference", difference.cast(TOTAL)))


def expense_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly expenses on which the staged export and the ledgers no longer agree."""
    return disagreements(ledger.consolidated(spark, folder), tables.expense_staging(spark, folder))


# Oracle SQL (DuckDB, input tables as views).

EXPENSE_RECONCILIATION_SQL = f"""WITH {CONSOLIDATED_CTE},
ledgers AS (SELECT {normalized_cnpj('cnpj')} AS cnpj, period, CAST(sum(amount) AS DECIMAL(25,2)) AS amount FROM consolidated GROUP BY 1, 2),
staged AS (SELECT {normalized_cnpj('cnpj')} AS cnpj, trimestre AS period,
                  CAST(sum(coalesce(TRY_CAST(valor_despesas AS DECIMAL(25,2)), 0)) AS DECIMAL(25,2)) AS amount FROM expense_staging GROUP BY 1, 2)
SELECT coalesce(l.cnpj, s.cnpj) AS cnpj, coalesce(l.period, s.period) AS period, l.amount AS ledger_amount, s.amount AS staged_amount,
       CAST(coalesce(l.amount, 0) - coalesce(s.amount, 0) AS DECIMAL(25,2)) AS difference
FROM ledgers l FULL JOIN staged s ON l.cnpj IS NOT DISTINCT FROM s.cnpj AND l.period IS NOT DISTINCT FROM s.period
WHERE l.amount IS DISTINCT FROM s.amount"""
