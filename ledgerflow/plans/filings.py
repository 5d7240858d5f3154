"""What the ledgers lack and what they count too often."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.functions.dates import parse_registry_date
from ledgerflow.functions.money import MONEY, TOTAL, parse_comma_money, parse_dot_money
from ledgerflow.functions.periods import label_quarter, label_year, ordinal, period_from_path
from ledgerflow.operators.filters import claims_lines

# Money text with a decimal point, such as 1234.56, among text like 1.234,56.
DOT_DECIMAL = r"\A-?[0-9]+\.[0-9]{1,2}\z"


def missing_quarters(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per operator the quarters in the ledgers, from its registration on, for which it has no line.

    Lines are reduced to one row per operator and quarter, and these to one
    array per operator; quarters due are compared with that array.
    """
    filed = (lines.select(F.trim("reg_ans").alias("registry_id"), period_from_path("source_file").alias("period"))
             .where("period is not null").distinct())
    quarters = filed.agg(F.collect_set("period")).scalar()
    per_operator = filed.where("registry_id is not null").groupBy("registry_id").agg(
        F.collect_set("period").alias("filed"), F.max_by("period", ordinal(label_year("period"), label_quarter("period"))).alias("last_filed"))
    operators = registry.groupBy(F.trim("registro_operadora").alias("registry_id")).agg(
        F.min(parse_registry_date("data_registro_ans")).alias("since"))
    due = (operators.join(per_operator, "registry_id", "left")
           .withColumn("period", F.explode(F.array_except(quarters, F.coalesce("filed", F.array().cast("array<string>")))))
           .withColumns({"year": label_year("period"), "quarter": label_quarter("period")}))
    quarter_end = F.last_day(F.make_date("year", F.col("quarter") * 3, F.lit(1)))
    return due.where(F.col("since").isNull() | (quarter_end >= F.col("since"))).select(
        "registry_id", "period", "year", "quarter", "last_filed")


def missing_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Quarters for which a registered operator has no ledger."""
    return missing_quarters(tables.ledger_lines(spark, folder), tables.operator_registry(spark, folder))


def overstatement(claims: DataFrame, registry: DataFrame) -> DataFrame:
    """Per operator id and quarter of claims lines, the loaded total and what inflates it.

    ``registry_excess`` comes from registry ids on several registry rows,
    ``line_excess`` from repeated lines, ``money_excess`` from decimal points
    read as thousands marks; ``clean`` is what remains.  Equal lines are
    counted first, so the registry is joined to sums.
    """
    text = F.col("vl_saldo_final")
    meant = F.when(text.rlike(DOT_DECIMAL), parse_dot_money(text, MONEY, lenient=True)).otherwise(parse_comma_money(text, MONEY))
    lines = claims.groupBy(*claims.columns).agg(F.count(F.lit(1)).cast("decimal(19,0)").alias("times")).select(
        "reg_ans", period_from_path("source_file").alias("period"), "times", parse_comma_money(text, MONEY).alias("read"), meant.alias("meant"))
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)
    sums = lines.groupBy("reg_ans", "period").agg(
        total(F.col("read") * F.col("times")).alias("every_line"), total("read").alias("once"), total("meant").alias("clean"))
    rows = registry.groupBy("registro_operadora").agg(F.count(F.lit(1)).cast("decimal(10,0)").alias("rows"))
    loaded = (F.col("every_line") * F.coalesce("rows", F.lit(1).cast("decimal(10,0)"))).cast(TOTAL)
    excess = lambda more, less: (F.col(more) - F.col(less)).cast(TOTAL)
    return (sums.join(rows, F.col("reg_ans") == F.col("registro_operadora"), "left").withColumn("loaded", loaded)
            .select("reg_ans", "period", "loaded", excess("loaded", "every_line").alias("registry_excess"),
                    excess("every_line", "once").alias("line_excess"), excess("once", "clean").alias("money_excess"), "clean"))


def expense_overstatement(spark: SparkSession, folder: str) -> DataFrame:
    """How far repeated registry ids, repeated lines and misread money inflate claims expenses."""
    return overstatement(claims_lines(tables.ledger_lines(spark, folder)), tables.operator_registry(spark, folder))
