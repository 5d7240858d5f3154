"""How much of their premium revenue operators spend on claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.functions.money import MONEY, TOTAL, parse_comma_money, ratio_half_away
from ledgerflow.functions.periods import label_quarter, label_year, ordinal, period_from_path
from ledgerflow.plans.sql_fragments import comma_money, half_away_div, period_in_path

# Parent accounts whose balances hold those of all accounts below them.
CLAIMS_ACCOUNT = "41"
PREMIUM_ACCOUNT = "31"


def percent(part: str, whole: str) -> Column:
    """``part`` as a percentage of ``whole``; null unless ``whole`` is above zero."""
    return F.when(F.col(whole) > 0, ratio_half_away(F.col(part) * 100, whole, 2, TOTAL))


def premium_share(lines: DataFrame, claims: str = CLAIMS_ACCOUNT, premiums: str = PREMIUM_ACCOUNT) -> DataFrame:
    """Per operator and quarter its claims, premiums and their ratio, for the quarter and the year ending with it.

    Lines are summed per operator and quarter before the window looks back, so
    it holds no more than an operator's quarters.  Quarters without lines of
    either account have no row and add nothing to later years.
    """
    account, period = F.col("cd_conta_contabil"), period_from_path("source_file")
    known = (lines.where(account.isin(claims, premiums) & F.col("reg_ans").isNotNull() & period.isNotNull())
             .select(F.trim("reg_ans").alias("registry_id"), label_year(period).alias("year"), label_quarter(period).alias("quarter"),
                     account.alias("account"), parse_comma_money("vl_saldo_final", MONEY).alias("closing")))
    total = lambda wanted: F.coalesce(F.sum(F.when(F.col("account") == wanted, F.col("closing"))), F.lit(0)).cast(TOTAL)
    sums = known.groupBy("registry_id", "year", "quarter").agg(total(claims).alias("claims"), total(premiums).alias("premiums"))
    year = Window.partitionBy("registry_id").orderBy(ordinal("year", "quarter")).rangeBetween(-3, 0)
    return (sums.withColumns({f"year_{name}": F.sum(name).over(year).cast(TOTAL) for name in ("claims", "premiums")})
            .select("registry_id", "year", "quarter", "claims", "premiums", percent("claims", "premiums").alias("ratio_percent"),
                    percent("year_claims", "year_premiums").alias("year_ratio_percent")))


def claims_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """The share of premium revenue that each operator's claims consume, per quarter and year."""
    return premium_share(tables.ledger_lines(spark, folder))


# Oracle SQL (DuckDB, input tables as views).

CLAIMS_RATIO_SQL = f"""WITH typed AS (
  SELECT trim(reg_ans) AS registry_id, {period_in_path('source_file')} AS period, cd_conta_contabil AS account,
         {comma_money('vl_saldo_final')} AS closing
  FROM ledger_lines WHERE cd_conta_contabil IN ('31', '41')),
sums AS (
  SELECT registry_id, CAST(substr(period, 3, 4) AS INTEGER) AS year, CAST(substr(period, 1, 1) AS INTEGER) AS quarter,
         CAST(coalesce(sum(closing) FILTER (account = '41'), 0) AS DECIMAL(25,2)) AS claims,
         CAST(coalesce(sum(closing) FILTER (account = '31'), 0) AS DECIMAL(25,2)) AS premiums
  FROM typed WHERE registry_id IS NOT NULL AND period IS NOT NULL GROUP BY ALL),
years AS (
  SELECT a.*, (SELECT sum(b.claims) FROM sums b WHERE b.registry_id = a.registry_id AND a.year * 4 + a.quarter - b.year * 4 - b.quarter BETWEEN 0 AND 3) AS year_claims,
         (SELECT sum(b.premiums) FROM sums b WHERE b.registry_id = a.registry_id AND a.year * 4 + a.quarter - b.year * 4 - b.quarter BETWEEN 0 AND 3) AS year_premiums
  FROM sums a)
SELECT registry_id, year, quarter, claims, premiums,
       CASE WHEN premiums > 0 THEN CAST({half_away_div('claims * 1000000', 'premiums * 100')} AS DECIMAL(25,2)) END AS ratio_percent,
       CASE WHEN year_premiums > 0 THEN CAST({half_away_div('year_claims * 1000000', 'year_premiums * 100')} AS DECIMAL(25,2)) END AS year_ratio_percent
FROM years"""
