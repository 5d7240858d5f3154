"""Drop lines that a site repeats across its pages.

A navigation bar or legal notice stands on a large share of one site's pages
and nowhere else, so lines are counted per site and held against the number of
the site's pages, not against the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .rows import stored

# A line is boilerplate on more than this share of a site's pages ...
BOILERPLATE_RATIO = 0.08
# ... if that is at least so many pages, the fewest that show a habit.
LEAST_PAGES = 3


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text",
                      ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Per site the hashes of its boilerplate lines: ``site``, ``lines`` (array of long).

    A page counts once per line however often it repeats it, and pages of one
    site with the same text count as one.  Lines are
    compared without surrounding white space; blank lines never count.  At most
    lines-per-page / ratio lines of a site can pass, so the arrays stay small
    however many pages a site has.
    """
    lines = F.expr("array_distinct(transform(filter(split(text, '\\n', -1), l -> trim(BOTH ' \\t\\r' FROM l) <> ''), "
                   "l -> xxhash64(trim(BOTH ' \\t\\r' FROM l))))")
    pages = (docs.select(F.col(site).alias("site"), F.col(text).alias("text"))
             .select("site", F.xxhash64("text").alias("page"), lines.alias("lines")).dropDuplicates(["site", "page"]))
    seen = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
    totals = pages.groupBy("site").agg(F.count("*").alias("total"))
    common = seen.where(F.col("n") >= least_pages).join(totals, F.col("total").isNotNull() & seen["site"].eqNullSafe(totals["site"]))
    return (common.where(F.col("n") > ratio * F.col("total"))
            .groupBy(seen["site"].alias("site")).agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text",
                     ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; other columns and all rows stay.

    Null sites form one site.  Null and empty texts stay as they are.  The
    page side of the join is never grouped by site; a site that holds most
    pages is split by adaptive execution.
    """
    known = stored(boilerplate_lines(docs, site, text, ratio, least_pages), "boilerplate")
    known = known.select(F.col("site").alias("boilerplate site"), F.col("lines").alias("boilerplate lines"))
    rest = F.expr(f"array_join(filter(split(`{text}`, '\\n', -1), "
                  "l -> not array_contains(`boilerplate lines`, xxhash64(trim(BOTH ' \\t\\r' FROM l)))), '\\n')")
    joined = docs.join(known, docs[site].eqNullSafe(known["boilerplate site"]), "left")
    cleaned = F.when(F.col("boilerplate lines").isNull(), F.col(text)).otherwise(rest)
    return joined.withColumn(text, cleaned).select(*docs.columns)


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines its source repeats, and how many lines went."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text", F.col("text").alias("cleaned"))
    written = "size(filter(split({}, '\\n', -1), l -> trim(BOTH ' \\t\\r' FROM l) <> ''))"  # blank lines never go
    return drop_boilerplate(docs, text="cleaned").select(
        "doc_id", "source", F.expr("coalesce(size(split(text, '\\n', -1)), 0)").cast("long").alias("n_lines"),
        F.expr(f"case when text = cleaned or text is null then 0 else {written.format('text')} - {written.format('cleaned')} end").cast("long").alias("n_removed"),
        F.col("cleaned").alias("text"))
