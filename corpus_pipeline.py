"""Prepare documents for training, from raw texts to packed token sequences.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last returns the packed pieces.  Stages run on their
own: what one returns is written as Parquet and read back for the next.

Document ids may repeat or be null: stages that bring results back to their
documents number the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.near_duplicates import near_duplicates
from ledgerflow.llm.packing import packed_documents
from ledgerflow.llm.quality import passes, quality_ledger
from ledgerflow.llm.repeated_spans import drop_repeats
from ledgerflow.llm.rows import numbered, stored
from ledgerflow.llm.site_lines import drop_boilerplate
from ledgerflow.llm.tokens import TOKENIZER_FILE, tokenizer_path
from ledgerflow.tables import read_table

PASSAGE_BYTES = 200  # of the shortest passage that counts as repeated, about 40 words


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if they have it, counted again."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the prose policy, among them null and empty texts."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return quality_ledger(whole, key="document").where(passes("prose-1")).select("document.*")


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that a source repeats on many of its documents; null and empty texts stay as they are."""
    return _recounted(drop_boilerplate(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, null last.

    Null and empty texts are near duplicates of nothing and stay.
    """
    rows, number = numbered(docs)
    groups = stored(near_duplicates(rows, key=number).select(F.col(number).alias("member"), F.col("component_id").alias("group"))
                    .join(rows.select(F.col(number).alias("of"), F.col("doc_id").alias("id")), F.col("member") == F.col("of"))
                    .select("member", "group", F.struct(F.col("id").isNull(), "id", "member").alias("order")), "groups")
    first = groups.groupBy("group").agg(F.min("order")["member"].alias("first"), F.count("*").alias("n")).where("n > 1").select("group", "first")
    others = groups.join(first, "group").where("member <> first").select(F.col("member").alias(number))
    return rows.join(others, number, "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that occur elsewhere as well; null and empty texts stay as they are."""
    rows, number = numbered(docs)
    return _recounted(drop_repeats(rows, key=number, window=PASSAGE_BYTES)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences; null and empty texts are an end token each."""
    return packed_documents(docs, tokenizer_path(TOKENIZER_FILE))


STAGES = [
    ("quality", reject_low_quality),
    ("site lines", drop_site_lines),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
