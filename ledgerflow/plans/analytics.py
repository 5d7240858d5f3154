"""Analytical queries over the loaded expense facts and aggregates.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame.  The facts are the staged consolidated rows that the
fact-table load accepts (see ``ledgerflow.operators.staging``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.operators import aggregates as agg
from ledgerflow.operators.latest import keep_latest
from ledgerflow.operators.staging import staging_facts
from ledgerflow.plans.sql_fragments import FACTS_CTE, half_away_div

TOP_K = 5


def facts(spark: SparkSession, folder: str) -> DataFrame:
    """The staged rows the fact-table load accepts, typed."""
    return staging_facts(tables.expense_staging(spark, folder))


def operator_quarter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total expense per legal name and quarter, merging CNPJs that share a name."""
    return agg.quarter_totals(facts(spark, folder)).select(
        "legal_name", "year", "quarter", "total", "cnpjs")


def operator_quarter_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Each legal name's loaded quarters, numbered from the oldest and from the newest."""
    totals = agg.quarter_totals(facts(spark, folder)).select("legal_name", "year", "quarter", "total")
    return agg.rank_periods(totals).withColumnsRenamed({"rank_asc": "from_oldest", "rank_desc": "from_newest"})


def quarter_mean_expense(spark: SparkSession, folder: str) -> DataFrame:
    """Per quarter: number of facts, their sum and mean (the above-average baseline)."""
    return agg.period_means(facts(spark, folder)).select(
        "year", "quarter", "facts", "total", "mean")


def operator_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Every legal name's first and last quarterly totals and growth percent."""
    return agg.growth_by_name(facts(spark, folder))


def fastest_growing(facts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` legal names of ``facts`` with the highest growth percent."""
    return largest_growth(agg.growth_by_name(facts), k)


def largest_growth(growth: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` legal names with the highest growth percent."""
    known = growth.where(F.col("growth_percent").isNotNull()).select("legal_name", "growth_percent")
    return agg.top_by(known, "growth_percent", "legal_name", k)


def top_growth(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` legal names with the highest growth between their own first
    and last quarters; single-quarter and flat names are left out."""
    return fastest_growing(facts(spark, folder), k)


def above_average_operators(spark: SparkSession, folder: str) -> DataFrame:
    """How many legal names beat their quarter's mean fact in two or more quarters."""
    return agg.count_names_above(facts(spark, folder), 2)


def operator_above_average_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Per legal name, the quarters in which one of its facts beats the quarter's mean."""
    return agg.quarters_above_mean(facts(spark, folder))


def above_average_latest_quarters(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """As ``above_average_operators`` over the ``n`` newest loaded quarters only."""
    return agg.count_names_above(keep_latest(facts(spark, folder), n), 2)


# Oracle SQL (DuckDB, input tables as views) stating each query's result.

OPERATOR_QUARTER_TOTALS_SQL = f"""WITH {FACTS_CTE}
SELECT legal_name, year, quarter, CAST(sum(amount) AS DECIMAL(25,2)) AS total,
       count(DISTINCT cnpj) AS cnpjs
FROM facts GROUP BY legal_name, year, quarter"""

QUARTER_MEAN_EXPENSE_SQL = f"""WITH {FACTS_CTE}
SELECT year, quarter, count(*) AS facts, CAST(sum(amount) AS DECIMAL(25,2)) AS total,
       CAST({half_away_div('sum(amount) * 100', 'count(*)')} AS DECIMAL(18,2)) AS mean
FROM facts GROUP BY year, quarter"""
