"""Listing-page jobs: which archives a mirror publishes and which to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import tables
from ledgerflow.sources.listing import latest_site_archives, page_links


def listing_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every anchor target of the stored listing pages, classified."""
    return page_links(tables.listing_pages(spark, folder))


def latest_quarter_archives(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Per mirror, the three newest quarter archives it publishes."""
    return latest_site_archives(tables.listing_pages(spark, folder), n).select(
        "site", "year", "quarter", "archive", "url")


_HREFS = """raw_links AS (
  SELECT url, unnest(regexp_extract_all(html, '(?is)<a\\s[^>]*?href\\s*=\\s*"([^"]*)"', 1)
         || regexp_extract_all(html, '(?is)<a\\s[^>]*?href\\s*=\\s*''([^'']*)''', 1)) AS raw
  FROM listing_pages),
links AS (
  SELECT DISTINCT url, regexp_replace(replace(replace(replace(replace(replace(raw,
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
         '^\\s+|\\s+$', '', 'g') AS link
  FROM raw_links)"""

LISTING_LINKS_SQL = f"""WITH {_HREFS}
SELECT url, link,
  CASE WHEN regexp_full_match(replace(link, '/', ''), '[0-9]{{4}}') THEN 'year'
       WHEN regexp_full_match(link, '[1-4]T[0-9]{{4}}\\.zip') THEN 'archive' ELSE 'other' END AS kind
FROM links"""

LATEST_QUARTER_ARCHIVES_SQL = f"""WITH {_HREFS},
years AS (SELECT url AS site, url || replace(link, '/', '') || '/' AS year_url FROM links
          WHERE regexp_matches(url, '/contabeis/$') AND regexp_full_match(replace(link, '/', ''), '[0-9]{{4}}')),
arch AS (SELECT y.site, CAST(substr(l.link, 3, 4) AS INTEGER) AS year,
                CAST(substr(l.link, 1, 1) AS INTEGER) AS quarter, l.link AS archive, max(y.year_url) || l.link AS url
         FROM years y JOIN links l ON l.url = y.year_url
         WHERE regexp_full_match(l.link, '[1-4]T[0-9]{{4}}\\.zip') GROUP BY y.site, l.link),
ranked AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY year DESC, quarter DESC) AS rn FROM arch)
SELECT site, year, quarter, archive, url FROM ranked WHERE rn <= 3"""
