"""Links of stored directory-listing pages, extracted and classified in the JVM.

``listing_pages`` rows are ``(url, html, fetched_at)``.  Anchor targets are
found with one regular expression (tag and attribute in any case, value in
either quote) and exploded into rows; nothing is parsed on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# href value of an <a> element: group 2, between matching quotes (group 1).
# Other attributes before it are stepped over whole, quoted values included.
ANCHOR_HREF = r"""(?is)<a(?:\s+(?!href[\s=])[^\s=>"']+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>"']+))?)*\s+href\s*=\s*(["'])(.*?)\1"""
# A year folder once '/' is removed, and a quarter archive name, exactly.
YEAR_FOLDER = r"\A[0-9]{4}\z"
QUARTER_ARCHIVE = r"\A[1-4]T[0-9]{4}\.zip\z"
SITE_ROOT = r"/contabeis/\z"


# The five predefined HTML entities and the characters they stand for; an
# attribute value is read with them decoded, "&amp;" last.
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def unescape_entities(c):
    """Decode the predefined HTML entities."""
    for entity, char in HTML_ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def strip_blanks(c):
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")


def link_kind(link):
    """``year``, ``archive`` or ``other`` for a link."""
    return (F.when(F.regexp_replace(link, "/", "").rlike(YEAR_FOLDER), F.lit("year"))
            .when(link.rlike(QUARTER_ARCHIVE), F.lit("archive"))
            .otherwise(F.lit("other")))


def page_links(pages: DataFrame) -> DataFrame:
    """One row per distinct ``(url, link)``: each anchor's href, with HTML
    entities decoded and blanks trimmed, and its kind (``year``, ``archive``
    or ``other``)."""
    links = pages.select("url", F.explode(F.regexp_extract_all("html", F.lit(ANCHOR_HREF), 2)).alias("raw"))
    trimmed = links.select("url", strip_blanks(unescape_entities(F.col("raw"))).alias("link")).distinct()
    return trimmed.select("url", "link", link_kind(F.col("link")).alias("kind"))


def latest_site_archives(pages: DataFrame, n: int = 3) -> DataFrame:
    """Per mirror site (a root page ending in ``/contabeis/``), its ``n`` newest
    quarter archives: year folders come from the root page, archives from the
    year pages of those folders.  An archive linked from several counts once, in
    the newest folder."""
    links = page_links(pages)
    roots = links.where(F.col("url").rlike(SITE_ROOT) & (F.col("kind") == "year"))
    year_pages = roots.select(
        F.col("url").alias("site"),
        F.concat(F.col("url"), F.regexp_replace("link", "/", ""), F.lit("/")).alias("year_url"))
    archives = links.where(F.col("kind") == "archive").select(
        F.col("url").alias("year_url"), F.col("link").alias("archive"))
    found = (year_pages.join(archives, "year_url")
             .select("site", F.substring("archive", 3, 4).cast("int").alias("year"),
                     F.substring("archive", 1, 1).cast("int").alias("quarter"), "archive",
                     F.concat("year_url", "archive").alias("url")))
    once = found.groupBy("site", "year", "quarter").agg(
        F.min("archive").alias("archive"), F.max("url").alias("url"))
    newest = Window.partitionBy("site").orderBy(F.desc("year"), F.desc("quarter"))
    return (once.withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") <= n).drop("_rank"))
