"""The operator registry over time.

The registry file is published again and again; operators enter, leave, and
change tax id, name or state.  These jobs list such changes and put expenses
under the identity an operator had when they arose.

Publications are as few as the calendar allows, so an operator's history, one
identity per publication, fits in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables
from ledgerflow.functions.cnpj import normalize_cnpj
from ledgerflow.functions.money import TOTAL
from ledgerflow.functions.periods import label_quarter, label_year
from ledgerflow.functions.text import nfc, visible_text
from ledgerflow.operators.filters import claims_lines
from ledgerflow.plans.ledger import line_totals, with_period

DAY_MICROS = 86_400_000_000


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Operators that differ between a publication and the next newer one.

    ``change`` is ``added``, ``removed`` or ``changed`` (tax id, name or state
    once spelling is evened out).  Of rows that repeat an id within one
    publication the lowest counts.  Each identity is put beside its neighbours
    in time by one grouping, without joining publications to each other.
    """
    times = snapshots.agg(F.collect_set("published_at")).scalar()
    evened = snapshots.select(
        "published_at", F.trim("registro_operadora").alias("registry_id"), normalize_cnpj("cnpj").alias("cnpj"),
        visible_text(nfc("razao_social")).alias("name"), visible_text(F.upper("uf")).alias("state"))
    known = (evened.groupBy("published_at", "registry_id")
             .agg(F.min(F.struct("cnpj", "name", "state")).alias("identity")).withColumn("times", times))
    before = F.array_max(F.filter("times", lambda t: t < F.col("published_at")))
    after = F.array_min(F.filter("times", lambda t: t > F.col("published_at")))
    none = F.lit(None).cast(known.schema["identity"].dataType)
    sides = F.array(
        F.struct(before.alias("old"), F.col("published_at").alias("new"), none.alias("was"), F.col("identity").alias("is")),
        F.struct(F.col("published_at").alias("old"), after.alias("new"), F.col("identity").alias("was"), none.alias("is")))
    pairs = (known.select("registry_id", F.explode(sides).alias("side")).select("registry_id", "side.*")
             .where("old is not null and new is not null")
             .groupBy("old", "new", "registry_id").agg(F.min("was").alias("was"), F.min("is").alias("is")))
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").otherwise("changed")
    return pairs.where(~F.col("was").eqNullSafe(F.col("is"))).select(
        F.col("old").alias("old_published_at"), F.col("new").alias("new_published_at"), "registry_id", change.alias("change"),
        *(F.col(f"{side}.{field}").alias(f"{age}_{field}") for field in ("cnpj", "name", "state") for age, side in (("old", "was"), ("new", "is"))))


def registry_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Operators added, removed or changed from each registry publication to the next."""
    return snapshot_changes(tables.registry_snapshots(spark, folder))


def identify_as_registered(totals: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``totals`` (``reg_ans``, ``period``, ``amount``) with the identity registered at the time.

    That is the newest one published before the quarter ended (UTC), else the
    oldest; without a period the newest.  Operators in no publication have no
    identity.
    """
    identity = F.struct("cnpj", F.col("razao_social").alias("legal_name"), F.col("uf").alias("state"))
    histories = (snapshots.groupBy("registro_operadora", "published_at").agg(F.min(identity).alias("identity"))
                 .groupBy("registro_operadora")
                 .agg(F.array_sort(F.collect_list(F.struct("published_at", "identity"))).alias("history")))
    next_quarter = F.add_months(F.make_date(label_year("period"), label_quarter("period") * 3, F.lit(1)), 1)
    ended = F.unix_date(next_quarter).cast("long") * DAY_MICROS
    published = F.filter("history", lambda v: F.col("ended").isNull() | (F.unix_micros(v["published_at"]) < F.col("ended")))
    chosen = F.coalesce(F.try_element_at(published, F.lit(-1)), F.try_element_at("history", F.lit(1)))
    joined = totals.withColumn("ended", ended).join(histories, F.col("reg_ans") == F.col("registro_operadora"), "left")
    return joined.withColumn("chosen", chosen).select("reg_ans", "period", "chosen.identity.*", "amount")


def expenses_as_registered(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly claims expenses per operator under its tax id, name and state of that time."""
    totals = line_totals(with_period(claims_lines(tables.ledger_lines(spark, folder)))).select(
        "reg_ans", "period", F.coalesce("amount", F.lit(0)).cast(TOTAL).alias("amount"))
    return identify_as_registered(totals, tables.registry_snapshots(spark, folder))
