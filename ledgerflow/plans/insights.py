"""Further views of the expense data: claims by account code, each operator's
quarterly series, ledger files republished late, and operators' shares of
their state's expenses.

All three are grouped aggregations (two-phase, so a hot operator or account is
reduced map-side); the series uses a window only over one name's quarters,
whose number is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.functions.money import MONEY, TOTAL, parse_comma_money, ratio_half_away
from ledgerflow.functions.periods import is_exact_label, label_quarter, label_year, ordinal
from ledgerflow.functions.text import contains_keyword
from ledgerflow.operators import aggregates as agg
from ledgerflow.operators.filters import claims_lines
from ledgerflow.operators.staging import staging_facts
from ledgerflow.plans import expenses
from ledgerflow.plans.ledger import with_period
from ledgerflow.plans.sql_fragments import CLAIMS_CTE, ENRICHED_CTE, FACTS_CTE, comma_money, period_in_path

LATE_AFTER_DAYS = 90


def account_totals(lines: DataFrame) -> DataFrame:
    """Per account code and quarter of claims lines: level (code length; shorter
    codes are parent accounts, so levels must not be summed together), line
    count, distinct operators and the closing-balance total."""
    claims = with_period(claims_lines(lines))
    return (claims.groupBy("cd_conta_contabil", "period")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("reg_ans").alias("operators"),
                 F.coalesce(F.sum(parse_comma_money("vl_saldo_final", MONEY)), F.lit(0)).cast(TOTAL)
                 .alias("closing_total"))
            .select(F.col("cd_conta_contabil").alias("account"),
                    F.length("cd_conta_contabil").alias("level"), "period", "lines", "operators",
                    "closing_total"))


def claims_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Claims lines and totals per account code and quarter."""
    return account_totals(tables.ledger_lines(spark, folder))


def quarter_series(facts: DataFrame) -> DataFrame:
    """Per legal name and loaded quarter: the total, the previous loaded
    quarter's total and the change in percent (null without a previous
    quarter or when it is not positive)."""
    totals = (facts.groupBy("legal_name", "year", "quarter").agg(F.sum("amount").alias("total"))
              .withColumn("_ord", ordinal("year", "quarter")))
    previous = F.lag("total").over(Window.partitionBy("legal_name").orderBy("_ord"))
    with_prev = totals.withColumn("previous_total", previous)
    change = ratio_half_away((F.col("total") - F.col("previous_total")) * 100, F.col("previous_total"), 2,
                             "decimal(18,2)")
    return with_prev.select(
        "legal_name", "year", "quarter", "total", "previous_total",
        F.when(F.col("previous_total") > 0, change).alias("change_percent"))


def operator_quarter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every legal name's quarterly totals with the change from the previous quarter."""
    return quarter_series(staging_facts(tables.expense_staging(spark, folder)))


def late_files(lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Ledger files published more than ``late_after_days`` after the end of
    their quarter: file, quarter, publication time, delay in days (counted on
    UTC dates, whatever the session time zone), lines and claims closing total."""
    tagged = (lines.withColumn("_claim", contains_keyword("descricao"))
              .withColumn("period", F.regexp_extract(F.substring_index("source_file", "/", -1),
                                                     r"([1-4]T[0-9]{4})", 1)))
    tagged = tagged.where(F.col("period") != "")
    per_file = (tagged.groupBy("source_file", "period", "file_modified")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.coalesce(F.sum(F.when(F.col("_claim"), parse_comma_money("vl_saldo_final", MONEY))),
                                F.lit(0)).cast(TOTAL).alias("claims_total")))
    quarter_end = F.last_day(F.make_date(label_year("period"), label_quarter("period") * 3, F.lit(1)))
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("file_modified") / 86400).cast("int"))
    delay = F.datediff(utc_day, quarter_end)
    return (per_file.withColumn("delay_days", delay)
            .where(F.col("delay_days") > late_after_days)
            .select("source_file", "period", "file_modified", "delay_days", "lines", "claims_total"))


def late_republications(spark: SparkSession, folder: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Ledger files published long after their quarter, with their claims totals."""
    return late_files(tables.ledger_lines(spark, folder), late_after_days)


def state_shares(enriched: DataFrame) -> DataFrame:
    """Per state, quarter and legal name: the name's total, the state's total
    for the quarter and the share in percent (half away from zero, two places).
    Rows whose period label is not well formed (such as ``5T2025``) are left out.

    State totals are joined back rather than computed with a window, so no
    task holds a whole state.  The state text is not a bounded vocabulary, so
    the join is left to adaptive execution, which broadcasts the totals only
    when their measured size is small.
    """
    keyed = (enriched.where(F.col("state").isNotNull() & F.col("razao_social").isNotNull()
                            & is_exact_label("trimestre"))
             .withColumn("year", label_year("trimestre")).withColumn("quarter", label_quarter("trimestre")))
    per_name = keyed.groupBy("state", "year", "quarter", F.col("razao_social").alias("legal_name")).agg(
        F.sum("amount").alias("total"))
    per_state = per_name.groupBy("state", "year", "quarter").agg(F.sum("total").alias("state_total"))
    return (per_name.join(per_state, ["state", "year", "quarter"])
            .select("state", "year", "quarter", "legal_name", "total", "state_total",
                    ratio_half_away(F.col("total") * 100, F.col("state_total"), 2, "decimal(7,2)")
                    .alias("share_percent")))


def operator_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each operator's share of its state's validated claims expense per quarter."""
    return state_shares(expenses.enrich_by_cnpj(spark, folder))


def state_growth(enriched: DataFrame) -> DataFrame:
    """Per state: its first and last quarters' validated totals and the growth
    percent, as the per-name growth does for legal names; only well-formed
    period labels count."""
    facts = (enriched.where(F.col("state").isNotNull() & is_exact_label("trimestre"))
             .select("state", label_year("trimestre").alias("year"), label_quarter("trimestre").alias("quarter"),
                     "amount"))
    return agg.growth_by(facts, "state")


def claims_growth_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of each state's validated claims expense between its first and last quarters."""
    return state_growth(expenses.enrich_by_cnpj(spark, folder))


# Oracle SQL (DuckDB, input tables as views).

CLAIMS_BY_ACCOUNT_SQL = f"""WITH claims AS (
  SELECT *, {period_in_path('source_file')} AS period FROM ledger_lines
  WHERE coalesce(regexp_matches(nfc_normalize(descricao), '(?i)(evento|sinistro)'), false))
SELECT cd_conta_contabil AS account, length(cd_conta_contabil) AS level, period, count(*) AS lines,
       count(DISTINCT reg_ans) AS operators,
       CAST(coalesce(sum({comma_money('vl_saldo_final')}), 0) AS DECIMAL(25,2)) AS closing_total
FROM claims GROUP BY cd_conta_contabil, period"""

OPERATOR_QUARTER_SERIES_SQL = f"""WITH {FACTS_CTE},
totals AS (SELECT legal_name, year, quarter, sum(amount) AS total FROM facts GROUP BY ALL),
series AS (SELECT *, lag(total) OVER (PARTITION BY legal_name ORDER BY year, quarter) AS previous_total FROM totals)
SELECT legal_name, year, quarter, CAST(total AS DECIMAL(25,2)) AS total,
       CAST(previous_total AS DECIMAL(25,2)) AS previous_total,
       CASE WHEN previous_total > 0 THEN CAST(CAST(sign(total - previous_total) * ((2 * abs(CAST((total - previous_total) * 1000000 AS HUGEINT))
            + CAST(previous_total * 100 AS HUGEINT)) // (2 * CAST(previous_total * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 100
            AS DECIMAL(18,2)) END AS change_percent
FROM series"""

LATE_REPUBLICATIONS_SQL = """WITH tagged AS (
  SELECT *, regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '([1-4]T[0-9]{4})', 1) AS period,
         coalesce(regexp_matches(nfc_normalize(descricao), '(?i)(evento|sinistro)'), false) AS claim
  FROM ledger_lines),
per_file AS (
  SELECT source_file, period, file_modified, count(*) AS lines,
         CAST(coalesce(sum(CASE WHEN claim THEN CAST(replace(replace(vl_saldo_final, '.', ''), ',', '.') AS DECIMAL(18,2)) END), 0)
              AS DECIMAL(25,2)) AS claims_total
  FROM tagged WHERE period <> '' GROUP BY source_file, period, file_modified)
SELECT source_file, period, file_modified,
       date_diff('day', last_day(make_date(CAST(substr(period, 3, 4) AS INTEGER), CAST(substr(period, 1, 1) AS INTEGER) * 3, 1)),
                 CAST(timezone('UTC', file_modified) AS DATE)) AS delay_days, lines, claims_total
FROM per_file
WHERE date_diff('day', last_day(make_date(CAST(substr(period, 3, 4) AS INTEGER), CAST(substr(period, 1, 1) AS INTEGER) * 3, 1)),
                CAST(timezone('UTC', file_modified) AS DATE)) > 90"""

OPERATOR_SHARE_BY_STATE_SQL = f"""WITH {ENRICHED_CTE},
per_name AS (
  SELECT state, CAST(substr(trimestre, 3, 4) AS INTEGER) AS year, CAST(substr(trimestre, 1, 1) AS INTEGER) AS quarter,
         razao_social AS legal_name, sum(amount) AS total
  FROM enriched
  WHERE state IS NOT NULL AND razao_social IS NOT NULL AND regexp_full_match(trimestre, '[1-4]T[0-9]{{4}}')
  GROUP BY ALL),
per_state AS (SELECT state, year, quarter, sum(total) AS state_total FROM per_name GROUP BY ALL)
SELECT n.state, n.year, n.quarter, n.legal_name, CAST(n.total AS DECIMAL(25,2)) AS total,
       CAST(s.state_total AS DECIMAL(35,2)) AS state_total,
       CAST(CAST(sign(n.total) * ((2 * abs(CAST(n.total * 1000000 AS HUGEINT)) + CAST(s.state_total * 100 AS HUGEINT))
            // (2 * CAST(s.state_total * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 100 AS DECIMAL(7,2)) AS share_percent
FROM per_name n JOIN per_state s USING (state, year, quarter)"""

def account_hierarchy(claims: DataFrame) -> DataFrame:
    """Per operator id, quarter and parent account code: the parent's closing
    total next to the summed closing totals of its direct child codes (one
    digit longer), and their difference.

    Lines without a registry id or without a period in their file name are
    left out: their accounts cannot be attributed to one operator and quarter.
    Both sides are aggregated first (two-phase, so a hot operator is reduced
    map-side) and only the per-account totals are joined.
    """
    tagged = (with_period(claims)
              .select("reg_ans", "period", F.col("cd_conta_contabil").alias("account"),
                      parse_comma_money("vl_saldo_final", MONEY).alias("closing")))
    per_account = tagged.groupBy("reg_ans", "period", "account").agg(
        F.coalesce(F.sum("closing"), F.lit(0)).cast(TOTAL).alias("total"))
    children = (per_account.where(F.length("account") > 1)
                .groupBy("reg_ans", "period",
                         F.expr("substring(account, 1, length(account) - 1)").alias("account"))
                .agg(F.sum("total").cast(TOTAL).alias("children_total"),
                     F.count(F.lit(1)).alias("children")))
    joined = per_account.join(children, ["reg_ans", "period", "account"])
    return joined.select("reg_ans", "period", "account", F.col("total").alias("parent_total"),
                         "children_total", "children",
                         (F.col("total") - F.col("children_total")).cast(TOTAL).alias("difference"))


def account_hierarchy_check(spark: SparkSession, folder: str) -> DataFrame:
    """Claims parent accounts against the sum of their child accounts."""
    return account_hierarchy(claims_lines(tables.ledger_lines(spark, folder)))


ACCOUNT_HIERARCHY_CHECK_SQL = f"""WITH {CLAIMS_CTE},
per_account AS (
  SELECT reg_ans, period, cd_conta_contabil AS account,
         CAST(coalesce(sum({comma_money('vl_saldo_final')}), 0) AS DECIMAL(25,2)) AS total
  FROM claims GROUP BY reg_ans, period, cd_conta_contabil),
children AS (
  SELECT reg_ans, period, substr(account, 1, length(account) - 1) AS account,
         CAST(sum(total) AS DECIMAL(25,2)) AS children_total, count(*) AS children
  FROM per_account WHERE length(account) > 1 GROUP BY ALL)
SELECT p.reg_ans, p.period, p.account, p.total AS parent_total, c.children_total, c.children,
       CAST(p.total - c.children_total AS DECIMAL(25,2)) AS difference
FROM per_account p
JOIN children c ON p.reg_ans = c.reg_ans AND p.period = c.period AND p.account = c.account"""
