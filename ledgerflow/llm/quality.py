"""Quality rules as a ledger of failure bits.

Every text is measured once.  The ledger keeps the measurements and one bit per
rule the text fails; a policy is a version name for the set of rules that count.
Verdicts under any policy, and what a rule changes, come from the bits alone.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..tables import read_table
from .rows import map_batches, text_bytes

SYMBOLS = b"#*$%&|<>"

MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# Rule name -> condition under which a text fails it, over the measurements.
# A rule's bit is its place in this list: append new rules, never reorder.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

BASE_RULES = ["few_words", "repeated_phrases"]

# Policies by version; a published version keeps its rules.
POLICIES = {
    "base-1": BASE_RULES,
    "prose-1": [*BASE_RULES, "symbols", "repeated_lines", "word_length"],
}


def measure(text: bytes) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASUREMENTS``.

    Words are runs without ASCII white space.  A repeated word stands in a
    window of three words that occurs twice or more; lines without a word
    count neither as lines nor as repeats.
    """
    words = text.split()
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = end = 0
    if len(times) < len(windows):
        for start, window in enumerate(windows):
            if times[window] > 1:
                repeated += start + 3 - max(start, end)
                end = start + 3
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated)


def rule_bits(names: list[str]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in names)


def quality_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: its key, the measurements and ``failed``, the bits of the rules it fails.

    Null and empty texts have no words and fail ``few_words``.  The key may be
    any column, also a struct of all others; the rest is not looked at.
    """
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = list(zip(*map(measure, text_bytes(batch.column(1))))) or [()] * len(MEASUREMENTS)
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(row, pa.int64()) for row in rows)], [key, *MEASUREMENTS])

    schema = StructType([docs.schema[key], *(StructField(name, LongType()) for name in MEASUREMENTS)])
    measured = map_batches(docs.select(key, text), convert, schema)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def passes(policy: str, failed: Column | str = "failed") -> Column:
    """Whether a text passes every rule of the policy."""
    column = F.col(failed) if isinstance(failed, str) else failed
    return column.bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0


def rule_effects(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: how many texts fail it, and how many only it rejects.

    The second count is what dropping the rule would let in.  Texts are first
    counted by their bits, so the work after that does not grow with them.
    """
    names, mask = POLICIES[policy], rule_bits(POLICIES[policy])
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(rule_bits([name])).alias("bit")) for name in names)))
    each = counts.select("bits", "n", rules.alias("r")).select("r.rule", "r.bit", "bits", "n")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("rejected_by_it_alone"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document: measurements, failure bits, the base verdict and the full one."""
    ledger = quality_ledger(read_table(spark, sf_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base-1")).alias("base_failed"), passes("prose-1").alias("kept"), "failed", "n_lines")
