"""Aggregations of the expense flow.

All of them are plain ``groupBy`` aggregations, which Spark computes in two
phases (partial per map task, final after the shuffle); a key that holds a
large share of the rows is therefore reduced map-side before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY, divide_half_away, ratio_half_away
from ledgerflow.functions.periods import label, ordinal, period_key


def consolidate(df: DataFrame, keys: list[str], amount: str = "amount",
                dtype: str = MONEY) -> DataFrame:
    """Sum ``amount`` per ``keys``; null keys form groups of their own and a
    group whose amounts are all null sums to 0.  Zero and negative sums stay."""
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(amount), F.lit(0)).cast(dtype).alias(amount))


def quarter_totals(facts: DataFrame) -> DataFrame:
    """Per ``(legal_name, year, quarter)``: summed amount and distinct CNPJs.

    CNPJs sharing an exact name merge.
    """
    return facts.groupBy("legal_name", "year", "quarter").agg(
        F.sum("amount").alias("total"),
        F.count_distinct("cnpj").alias("cnpjs"))


def period_means(facts: DataFrame) -> DataFrame:
    """Per ``(year, quarter)``: fact count, summed amount and the mean rounded
    half away from zero to cents (zeros and negatives included)."""
    return (facts.groupBy("year", "quarter")
            .agg(F.count(F.lit(1)).alias("facts"), F.sum("amount").alias("total"))
            .withColumn("mean", divide_half_away("total", "facts")))


def growth_by(facts: DataFrame, key: str = "legal_name") -> DataFrame:
    """Per ``key``: first and last quarterly totals and the growth percent.

    The first and last totals come from ``min_by``/``max_by`` over the quarter
    ordinal of the per-quarter totals, so no self-join or window is needed.
    ``growth_percent`` is ``(last - first) / first * 100`` rounded half away
    from zero to two places, null unless ``first > 0`` and ``first != last``.
    """
    return growth_of_totals(facts.groupBy(key, "year", "quarter").agg(F.sum("amount").alias("total")), key)


def growth_of_totals(totals: DataFrame, key: str = "legal_name") -> DataFrame:
    """The same from quarterly totals: one ``total`` per ``key``, ``year`` and ``quarter``."""
    per_key = totals.withColumn("_ord", ordinal("year", "quarter")).groupBy(key).agg(
        F.min("_ord").alias("_first_ord"),
        F.max("_ord").alias("_last_ord"),
        F.min_by("total", "_ord").alias("first_total"),
        F.max_by("total", "_ord").alias("last_total"),
        F.count(F.lit(1)).alias("quarters"))
    eligible = (F.col("first_total") > 0) & (F.col("first_total") != F.col("last_total"))
    growth = ratio_half_away((F.col("last_total") - F.col("first_total")) * 100,
                             F.col("first_total"), 2, "decimal(18,2)")
    return per_key.select(
        key,
        label(F.floor(F.col("_first_ord") / 4), F.col("_first_ord") % 4 + 1).alias("first_period"),
        label(F.floor(F.col("_last_ord") / 4), F.col("_last_ord") % 4 + 1).alias("last_period"),
        "first_total", "last_total", "quarters",
        F.when(eligible, growth).alias("growth_percent"))


def growth_by_name(facts: DataFrame) -> DataFrame:
    """Growth between each legal name's own first and last quarters."""
    return growth_by(facts, "legal_name")


def rank_periods(totals: DataFrame, key: str = "legal_name") -> DataFrame:
    """Number each key's quarters from the oldest (``rank_asc``) and from the
    newest (``rank_desc``).  The window holds one key's quarters, a number
    bounded by the calendar, so no task receives an unbounded partition."""
    by_key = Window.partitionBy(key)
    return (totals
            .withColumn("rank_asc", F.row_number().over(by_key.orderBy("year", "quarter")))
            .withColumn("rank_desc", F.row_number().over(by_key.orderBy(F.desc("year"), F.desc("quarter")))))


def above_mean_facts(facts: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Fact rows whose amount is strictly above their quarter's exact mean.

    ``amount > total / facts`` is evaluated as ``amount * facts > total`` so
    the mean is never rounded.  The means table has one row per quarter of a
    well-formed label (one quarter digit, four year digits), so it holds at
    most 40,000 rows whatever the data, and is broadcast.
    """
    if means is None:
        means = facts.groupBy("year", "quarter").agg(
            F.count(F.lit(1)).alias("facts"), F.sum("amount").alias("total"))
    means = F.broadcast(means.select("year", "quarter", "facts", "total"))
    return (facts.join(means, ["year", "quarter"])
            .where(F.col("amount") * F.col("facts") > F.col("total")))


def quarters_above_mean(facts: DataFrame) -> DataFrame:
    """Per legal name with a fact above its quarter's mean: the number of such
    quarters and their ``yyyy-q`` keys in ascending order."""
    above = (above_mean_facts(facts)
             .select("legal_name", "year", "quarter").distinct())
    return (above.groupBy("legal_name")
            .agg(F.count(F.lit(1)).alias("quarters_above"),
                 F.sort_array(F.collect_list(F.struct("year", "quarter"))).alias("_periods"))
            .select("legal_name", "quarters_above",
                    F.transform("_periods", lambda p: period_key(p["year"], p["quarter"])).alias("periods")))


def count_names_above(facts: DataFrame, min_quarters: int = 2) -> DataFrame:
    """One row: how many legal names are above their quarter's mean in at least
    ``min_quarters`` distinct quarters (0 when none)."""
    per_name = (above_mean_facts(facts)
                .select("legal_name", "year", "quarter").distinct()
                .groupBy("legal_name").agg(F.count(F.lit(1)).alias("n")))
    return per_name.agg(F.count_if(F.col("n") >= min_quarters).cast("bigint").alias("operators"))


def quarter_summary(facts: DataFrame) -> DataFrame:
    """Per ``(legal_name, year, quarter)``: the ``total`` and whether a fact is ``above`` its quarter's exact mean.

    What growth and above-average questions need of a quarter; it depends on
    that quarter's facts alone.
    """
    means = facts.groupBy("year", "quarter").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"))
    return (facts.join(F.broadcast(means), ["year", "quarter"])  # at most one row per well-formed label
            .groupBy("legal_name", "year", "quarter")
            .agg(F.sum("amount").cast("decimal(25,2)").alias("total"),
                 F.bool_or(F.col("amount") * F.col("_n") > F.col("_sum")).alias("above")))


def count_names_above_in(summary: DataFrame, min_quarters: int = 2) -> DataFrame:
    """``count_names_above`` from quarter summaries."""
    quarters = summary.groupBy("legal_name").agg(F.count_if("above").alias("n"))
    return quarters.agg(F.count_if(F.col("n") >= min_quarters).alias("operators"))


def partial_state_stats(enriched: DataFrame, name: str = "legal_name", state: str = "state", amount: str = "amount") -> DataFrame:
    """Per ``(legal_name, state)``, both non-null: ``amounts``, their ``total`` and squared ``deviations`` from their mean.

    Parts of a table summed up separately are combined by ``merge_state_stats``.
    """
    return (enriched.where(F.col(name).isNotNull() & F.col(state).isNotNull())
            .groupBy(F.col(name).alias("legal_name"), F.col(state).alias("state"))
            .agg(F.count(amount).alias("amounts"), F.sum(amount).cast("decimal(25,2)").alias("total"),
                 (F.var_pop(amount) * F.count(amount)).alias("deviations")))


def merge_state_stats(parts: DataFrame) -> DataFrame:
    """The statistics of ``operator_state_stats`` from partial ones.

    A part's deviations are moved from its own mean to the common one by its
    number of amounts times the squared distance of the two.
    """
    merged = parts.groupBy("legal_name", "state").agg(
        F.sum("amounts").alias("_n"), F.sum("total").cast("decimal(25,2)").alias("_total"),
        F.collect_list(F.struct("amounts", "total", "deviations")).alias("_parts"))
    squares = F.expr("aggregate(_parts, 0D, (sum, part) -> sum + part.deviations + part.amounts "
                     "* pow(cast(part.total / part.amounts - _total / _n as double), 2))")
    return merged.select(
        "legal_name", "state", F.col("_total").cast("decimal(18,2)").alias("total"),
        divide_half_away("_total", "_n").alias("mean"),
        F.when(F.col("_n") > 1, F.round(F.sqrt(squares / (F.col("_n") - 1)), 2)).cast("decimal(18,2)").alias("stddev"))


def operator_state_stats(enriched: DataFrame, name: str = "legal_name",
                         state: str = "state", amount: str = "amount", keep_null_keys: bool = False) -> DataFrame:
    """Per ``(name, state)``: total, mean and sample standard deviation of
    amounts (null for one row), rounded half away to cents.

    Rows without a name or state are left out, or form groups of their own
    with ``keep_null_keys``, so that totals add up to all expenses.
    """
    known = F.lit(keep_null_keys) | (F.col(name).isNotNull() & F.col(state).isNotNull())
    grouped = (enriched.where(known)
               .groupBy(name, state)
               .agg(F.sum(amount).alias("_total"), F.count(amount).alias("_n"),
                    F.stddev_samp(amount).alias("_sd")))
    return grouped.select(
        F.col(name).alias("legal_name"), F.col(state).alias("state"),
        F.col("_total").cast("decimal(18,2)").alias("total"),
        divide_half_away("_total", "_n").alias("mean"),
        F.round("_sd", 2).cast("decimal(18,2)").alias("stddev"))


def by_total() -> list[Column]:
    """Order of the statistics: total descending, ties by legal name then state."""
    return [F.desc("total"), F.asc("legal_name"), F.asc("state")]


def sort_by_total(stats: DataFrame) -> DataFrame:
    """The statistics in their usual order."""
    return stats.orderBy(*by_total())


def state_totals(stats: DataFrame) -> DataFrame:
    """Per state text (compared exactly): operator rows, summed totals and the
    mean total per row rounded half away to cents."""
    return (stats.groupBy("state")
            .agg(F.count(F.lit(1)).alias("operators"), F.sum("total").alias("_total"))
            .select("state", "operators",
                    F.col("_total").cast(MONEY).alias("total"),
                    divide_half_away("_total", "operators").alias("mean")))


def top_by(df: DataFrame, measure: str, key: str, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (nulls first, as a
    descending SQL sort puts them), ties by ``key`` ascending."""
    return df.orderBy(F.desc_nulls_first(measure), F.asc(key)).limit(k)
