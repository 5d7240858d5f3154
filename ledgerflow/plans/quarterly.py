"""Load the warehouse quarter by quarter and keep its answers after each load.

A load reads the staged rows of its own quarter only.  Beside the three tables
the warehouse keeps what each quarter contributes to them and to the analytical
questions: totals per name, and sums, counts and squared deviations per name
and state.  Those of all quarters are combined after each load, so the work
follows the number of operators, not the ledgers loaded before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.functions.money import MONEY, TOTAL
from ledgerflow.functions.periods import is_exact_label, label_quarter, label_year
from ledgerflow.operators import aggregates as agg
from ledgerflow.operators.dedup import dedup_registry_by_cnpj
from ledgerflow.operators.staging import staging_facts, validated_staging
from ledgerflow.plans import analytics, expenses, warehouse
from ledgerflow.session import run_dir, stored
from ledgerflow.sinks import warehouse as wh

QUARTER = ("year", "quarter")
NAME_TOTALS = wh.Table("name_totals", "legal_name string, year int, quarter int, total decimal(25,2), above boolean", QUARTER)
STATE_PARTS = wh.Table("state_parts", "legal_name string, state string, year int, quarter int, amounts bigint, "
                       "total decimal(25,2), deviations double", QUARTER)
ANSWERS = wh.Table("answers", "year int, quarter int, question string, rank int, name string, value decimal(25,2), "
                   "mean decimal(18,2)", QUARTER)


def answers(growth: DataFrame, states: DataFrame, above: DataFrame) -> DataFrame:
    """The three analytical questions in one table: ``question``, ``rank``, ``name``, ``value``, ``mean``."""
    def ranked(question: str, rows: DataFrame, value: str, name: str, mean: str = "null") -> DataFrame:
        order = Window.orderBy(F.desc_nulls_first(value), F.expr(name))  # a handful of rows
        return rows.select(F.lit(question).alias("question"), F.row_number().over(order).alias("rank"),
                           F.expr(name).cast("string").alias("name"), F.col(value).cast(TOTAL).alias("value"), F.expr(mean).cast(MONEY).alias("mean"))

    return (ranked("top_growth", growth, "growth_percent", "legal_name")
            .unionByName(ranked("top_states", states, "total", "state", "mean"))
            .unionByName(ranked("above_average_operators", above, "operators", "null")))


def content_mark(rows: DataFrame) -> str:
    """Text that changes when rows are added, removed or altered, but not with their order."""
    row = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def add_operators(spark: SparkSession, root: str, registry: DataFrame) -> None:
    """Add the registry's operators whose tax id the warehouse does not hold yet."""
    mark, version = content_mark(registry), wh.newest_version(spark, root)
    if version.marks.get("registry") == mark:
        return
    rows = stored(warehouse.operator_rows(registry), "operators")
    if wh.OPERATORS.name in version.folders:
        rows = rows.join(wh.same_bucket_rows(spark, root, wh.OPERATORS, rows, version).select("cnpj"), "cnpj", "left_anti")
    wh.load(spark, root, [wh.Change(wh.OPERATORS, rows, warehouse.operator_rules())], {"registry": mark})


def load_quarter(spark: SparkSession, root: str, staging: DataFrame, identities: DataFrame, year: int, quarter: int) -> None:
    """Load the staged rows of one quarter and answer the questions anew.

    ``identities`` is the registry with one row per tax id.  All tables change
    in one step.  A load that was stopped left nothing to
    undo, and repeating one that finished with the same rows changes nothing;
    with other rows it replaces the quarter's, under new ids.  Rows without a
    well-formed label count for the states of the quarter they are loaded with.
    """
    name, mark, version = f"{year}-{quarter}", content_mark(staging), wh.newest_version(spark, root)
    if version.marks.get(name) == mark:
        return
    place = {"year": year, "quarter": quarter}
    here = [F.lit(value).alias(column) for column, value in place.items()]
    facts = staging_facts(staging)
    parts = agg.partial_state_stats(expenses.identified(validated_staging(staging), identities), name="razao_social")
    version = wh.write(spark, root, version, [
        wh.Change(wh.CONSOLIDATED, facts, warehouse.fact_rules(), place),
        wh.Change(NAME_TOTALS, agg.quarter_summary(facts), replaces=place),
        wh.Change(STATE_PARTS, parts.select("*", *here), replaces=place)])
    statistics = agg.merge_state_stats(wh.read_table(spark, root, STATE_PARTS, version))
    version = wh.write(spark, root, version, [wh.Change(wh.AGGREGATED, statistics, warehouse.aggregate_rules(), {})])
    totals = wh.read_table(spark, root, NAME_TOTALS, version)
    answered = answers(analytics.largest_growth(agg.growth_of_totals(totals)),
                       expenses.largest_states(wh.read_table(spark, root, wh.AGGREGATED, version)), agg.count_names_above_in(totals))
    version = wh.write(spark, root, version, [wh.Change(ANSWERS, answered.select(*here, "*"), replaces=place)])
    wh.publish(spark, root, version, {name: mark})


def load_by_quarter(spark: SparkSession, root: str, staging: DataFrame, registry: DataFrame) -> None:
    """Load every quarter of ``staging``, oldest first; rows without a well-formed label come with the first."""
    add_operators(spark, root, registry)
    identities = stored(dedup_registry_by_cnpj(registry), "identities")
    exact = F.coalesce(is_exact_label("trimestre"), F.lit(False))
    quarters = staging.where(exact).select("trimestre", label_year("trimestre").alias("year"), label_quarter("trimestre").alias("quarter"))
    for number, row in enumerate(quarters.distinct().orderBy("year", "quarter").collect()):  # at most one per label
        own = F.col("trimestre") == row["trimestre"]
        load_quarter(spark, root, staging.where(own if number else own | ~exact), identities, row["year"], row["quarter"])


def warehouse_by_quarter(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The three analytical answers as they stood after each quarter's load."""
    root = target or run_dir(spark, "warehouse")
    load_by_quarter(spark, root, tables.expense_staging(spark, folder), tables.operator_registry(spark, folder))
    return wh.read_table(spark, root, ANSWERS)
