"""Jobs over unpacked ledger lines (``ledger_lines``) and the registry.

Ledger lines are the largest input and one operator can hold a large share of
them, so the consolidation aggregates lines per ``(registry id, period)``
before joining the registry: the join then sees one row per operator and
quarter instead of one per line, and the hot operator is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.functions.cnpj import normalize_cnpj
from ledgerflow.functions.money import MONEY, TOTAL, parse_comma_money
from ledgerflow.functions.periods import label, label_quarter, label_year, period_from_path, year_text
from ledgerflow.functions.text import nfc
from ledgerflow.operators import aggregates as agg
from ledgerflow.operators.audit import stage_counts
from ledgerflow.operators.dedup import dedup_registry_by_cnpj
from ledgerflow.operators.filters import claims_lines as keep_claims
from ledgerflow.operators.filters import quality_filter
from ledgerflow.operators.joins import enrich_by_cnpj, identify_lines
from ledgerflow.operators.latest import latest_periods
from ledgerflow.plans.sql_fragments import (CLAIMS_CTE, CONSOLIDATED_CTE, DEDUP_REGISTRY_CTE, KEYWORD_MATCH,
                                            comma_money, half_away_div, normalized_cnpj, period_in_path,
                                            valid_cnpj)
from ledgerflow.session import shared_dir


def with_period(lines: DataFrame, path: str = "source_file") -> DataFrame:
    """Add ``period`` (label from the file name) and ``year`` (its digits, text)."""
    period = period_from_path(path)
    return lines.withColumn("period", period).withColumn("year", year_text("period"))


def claims_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines whose description names claims; columns unchanged."""
    return keep_claims(tables.ledger_lines(spark, folder))


def typed_lines(lines: DataFrame, condition: Column | str | None = None) -> DataFrame:
    """Raw ledger lines as typed rows: money as decimals, NFC description and
    the period with its year and quarter from the source file name.

    ``condition`` keeps some of the typed rows.  It may name any typed column
    but the description and is checked before descriptions are composed, a step
    that Spark moves no later filter past, so it reaches the scan.
    """
    period = period_from_path("source_file")
    typed = lines.select(
        "source_file", "reg_ans",
        F.col("cd_conta_contabil").alias("account"),
        F.col("descricao").alias("description"),
        parse_comma_money("vl_saldo_inicial", MONEY).alias("opening"),
        parse_comma_money("vl_saldo_final", MONEY).alias("closing"),
        period.alias("period"),
        label_year(period).alias("year"),
        label_quarter(period).alias("quarter"),
        "file_modified")
    kept = typed if condition is None else typed.where(condition)
    return kept.withColumn("description", nfc("description"))


def typed_ledger_lines(spark: SparkSession, folder: str, condition: Column | str | None = None) -> DataFrame:
    """Every ledger line, typed; with ``condition`` those that meet it."""
    return typed_lines(tables.ledger_lines(spark, folder), condition)


def latest_lines(lines: DataFrame, n: int = 3) -> DataFrame:
    """Lines of the ``n`` newest periods present; lines without a period drop.

    The newest periods come from one scan of the file names; every line is
    then kept or dropped where it is read, by a broadcast of ``n`` rows.
    """
    period = period_from_path("source_file")
    tagged = lines.withColumn("period", period)
    newest = latest_periods(tagged.select(label_year("period").alias("_year"), label_quarter("period").alias("_quarter")), n, "_year", "_quarter")
    kept = F.broadcast(newest.select(label("_year", "_quarter").alias("period")))
    return tagged.join(kept, "period", "left_semi").select(*lines.columns, "period")


def latest_quarter_lines(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Ledger lines of the three newest quarters that exist."""
    return latest_lines(tables.ledger_lines(spark, folder), n)


def identify_ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger line with its operator identity by exact registry id text."""
    lines = with_period(tables.ledger_lines(spark, folder))
    joined = identify_lines(lines, tables.operator_registry(spark, folder))
    return joined.select("source_file", "data", "reg_ans", "cd_conta_contabil", "descricao",
                         "vl_saldo_inicial", "vl_saldo_final", "period", "year",
                         "registro_operadora", "cnpj", "razao_social")


def line_totals(claims: DataFrame) -> DataFrame:
    """Claims lines reduced per ``(reg_ans, period, year)``: line count and the
    parsed closing-balance sum (null when every balance is null)."""
    return (claims.groupBy("reg_ans", "period", "year")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(parse_comma_money("vl_saldo_final", MONEY)).alias("amount")))


def consolidate_totals(totals: DataFrame, registry: DataFrame) -> DataFrame:
    """Quarterly expenses per operator identity from per-id line totals
    (``line_totals``): the totals are joined to the registry by id and summed
    per ``(cnpj, legal_name, period, year)``.  An id has one row per quarter by
    then, so the join needs no guard against skew."""
    ids = registry.select("registro_operadora", "cnpj", "razao_social")
    identified = totals.join(ids, F.col("reg_ans") == F.col("registro_operadora"), "left")
    return (agg.consolidate(identified.select(
                F.col("cnpj"), F.col("razao_social").alias("legal_name"), "period", "year", "amount"),
                ["cnpj", "legal_name", "period", "year"], "amount", MONEY))


def consolidate_lines(claims: DataFrame, registry: DataFrame) -> DataFrame:
    """Quarterly claims expenses per operator from tagged claims lines.

    Equivalent to joining every line to the registry by id and summing per
    ``(cnpj, legal_name, period, year)``: the per-id partial sums are joined
    instead, which repeats a duplicated registry id's sum exactly as it would
    repeat its lines.  Null keys form their own groups; all-null sums give 0.
    """
    return consolidate_totals(line_totals(claims), registry)


def consolidated(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated claims expenses per operator identity and quarter."""
    lines = with_period(keep_claims(tables.ledger_lines(spark, folder)))
    return consolidate_lines(lines, tables.operator_registry(spark, folder))


def consolidated_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of claims closing balances per operator identity and quarter."""
    return consolidated(spark, folder)


def unmatched_ids(claims: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry ids of claims lines that match no registry row (null included),
    with line count, distinct periods and the closing-balance total."""
    per_period = (claims.groupBy("reg_ans", "period")
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.sum(parse_comma_money("vl_saldo_final", MONEY)).alias("amount")))
    ids = registry.select("registro_operadora").distinct()
    unmatched = per_period.join(ids, F.col("reg_ans") == F.col("registro_operadora"), "left_anti")
    return (unmatched.groupBy("reg_ans")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.count("period").cast("bigint").alias("periods"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("closing_total")))


def unmatched_registry_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Claims lines' registry ids with no registry match, with counts and totals."""
    lines = with_period(keep_claims(tables.ledger_lines(spark, folder)))
    return unmatched_ids(lines, tables.operator_registry(spark, folder))


def validated_consolidated(consolidated_rows: DataFrame) -> DataFrame:
    """Consolidated rows with a visible name, a positive amount and a valid CNPJ."""
    return quality_filter(consolidated_rows, "legal_name", "amount", "cnpj")


def stage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after each stage of the ledger flow.

    Every count derives from the per-``(registry id, quarter)`` line totals,
    which are computed in one scan of the ledger and checkpointed to the
    shared checkpoint folder (one row per operator and quarter).
    """
    shared_dir(spark)
    registry = tables.operator_registry(spark, folder)
    claims = with_period(keep_claims(tables.ledger_lines(spark, folder)))
    totals = line_totals(claims).checkpoint()
    ids = registry.select("registro_operadora").distinct()
    unmatched = totals.join(ids, F.col("reg_ans") == F.col("registro_operadora"), "left_anti")
    cons = consolidate_totals(totals, registry)
    valid = validated_consolidated(cons)
    keys = registry.select(normalize_cnpj("cnpj").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    unmatched_valid = valid.join(keys, normalize_cnpj("cnpj") == F.col("_key"), "left_anti")
    lines_count = totals.agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("rows"))
    unmatched_count = unmatched.agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("rows"))
    rest = stage_counts({"consolidated": cons, "validated": valid,
                         "unmatched_validated": unmatched_valid})
    return (lines_count.select(F.lit("claims_lines").alias("stage"), "rows")
            .unionByName(unmatched_count.select(F.lit("unmatched_lines").alias("stage"), "rows"))
            .unionByName(rest))


def expense_statistics(consolidated_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Validated consolidated rows joined to the CNPJ-deduplicated registry for
    the state, then total, mean and deviation per (legal name, state)."""
    valid = validated_consolidated(consolidated_rows).withColumn("_cnpj_key", normalize_cnpj("cnpj"))
    enriched = enrich_by_cnpj(valid, dedup_registry_by_cnpj(registry), "_cnpj_key")
    return agg.sort_by_total(agg.operator_state_stats(enriched, name="legal_name"))


def ledger_expense_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per operator name and state: total, mean and deviation of validated
    quarterly claims expenses, from ledger lines and the registry."""
    return expense_statistics(consolidated(spark, folder), tables.operator_registry(spark, folder))


# Oracle SQL (DuckDB, input tables as views).

CLAIMS_LINES_SQL = f"SELECT * FROM ledger_lines WHERE coalesce({KEYWORD_MATCH}, false)"

TYPED_LEDGER_LINES_SQL = f"""SELECT source_file, reg_ans, cd_conta_contabil AS account,
  nfc_normalize(descricao) AS description, {comma_money('vl_saldo_inicial')} AS opening,
  {comma_money('vl_saldo_final')} AS closing, {period_in_path('source_file')} AS period,
  CAST(substr({period_in_path('source_file')}, 3, 4) AS INTEGER) AS year,
  CAST(substr({period_in_path('source_file')}, 1, 1) AS INTEGER) AS quarter, file_modified
FROM ledger_lines"""

LATEST_QUARTER_LINES_SQL = f"""WITH tagged AS (SELECT *, {period_in_path('source_file')} AS period FROM ledger_lines),
kept AS (SELECT DISTINCT period, CAST(substr(period, 3, 4) AS INTEGER) AS y, CAST(substr(period, 1, 1) AS INTEGER) AS q
         FROM tagged WHERE period IS NOT NULL ORDER BY y DESC, q DESC LIMIT 3)
SELECT t.* FROM tagged t WHERE t.period IN (SELECT period FROM kept)"""

IDENTIFY_LEDGER_LINES_SQL = f"""SELECT l.source_file, l.data, l.reg_ans, l.cd_conta_contabil, l.descricao,
  l.vl_saldo_inicial, l.vl_saldo_final, {period_in_path('l.source_file')} AS period,
  substr({period_in_path('l.source_file')}, 3, 4) AS year,
  r.registro_operadora, r.cnpj, r.razao_social
FROM ledger_lines l LEFT JOIN operator_registry r ON l.reg_ans = r.registro_operadora"""

CONSOLIDATED_EXPENSES_SQL = f"""WITH {CONSOLIDATED_CTE}
SELECT cnpj, legal_name, period, year, amount FROM consolidated"""

UNMATCHED_REGISTRY_IDS_SQL = f"""WITH {CLAIMS_CTE}
SELECT reg_ans, count(*) AS lines, count(DISTINCT period) AS periods,
  CAST(coalesce(sum({comma_money('vl_saldo_final')}), 0) AS DECIMAL(25,2)) AS closing_total
FROM claims c WHERE NOT EXISTS (SELECT 1 FROM operator_registry r WHERE r.registro_operadora = c.reg_ans)
GROUP BY reg_ans"""

_VALIDATED_CONSOLIDATED = """validated AS (SELECT * FROM consolidated
  WHERE legal_name IS NOT NULL AND regexp_matches(legal_name, '[^\\s]') AND amount > 0 AND {valid})"""

STAGE_METRICS_SQL = f"""WITH {CONSOLIDATED_CTE},
{_VALIDATED_CONSOLIDATED.format(valid=valid_cnpj('cnpj'))}
SELECT 'claims_lines' AS stage, count(*) AS rows FROM claims
UNION ALL SELECT 'unmatched_lines', count(*) FROM claims c
  WHERE NOT EXISTS (SELECT 1 FROM operator_registry r WHERE r.registro_operadora = c.reg_ans)
UNION ALL SELECT 'consolidated', count(*) FROM consolidated
UNION ALL SELECT 'validated', count(*) FROM validated
UNION ALL SELECT 'unmatched_validated', count(*) FROM validated v
  WHERE NOT EXISTS (SELECT 1 FROM operator_registry r
                    WHERE {normalized_cnpj('r.cnpj')} = {normalized_cnpj('v.cnpj')})"""

LEDGER_EXPENSE_REPORT_SQL = f"""WITH {CONSOLIDATED_CTE},
{_VALIDATED_CONSOLIDATED.format(valid=valid_cnpj('cnpj'))},
{DEDUP_REGISTRY_CTE},
enriched AS (SELECT v.legal_name, d.uf AS state, v.amount FROM validated v
             LEFT JOIN dedup d ON {normalized_cnpj('v.cnpj')} = d.cnpj)
SELECT legal_name, state, CAST(sum(amount) AS DECIMAL(18,2)) AS total,
  CAST({half_away_div('sum(amount) * 100', 'count(amount)')} AS DECIMAL(18,2)) AS mean,
  CAST(round(stddev_samp(amount), 2) AS DECIMAL(18,2)) AS stddev
FROM enriched WHERE legal_name IS NOT NULL AND state IS NOT NULL
GROUP BY legal_name, state ORDER BY total DESC, legal_name, state"""
