"""Listing-page jobs and archive selection against oracle SQL, plus edge cases."""

from __future__ import annotations

import pytest

from ledgerflow.plans import ingest as I
from ledgerflow.plans import listing as Li
from ledgerflow.sources.listing import latest_site_archives, page_links
from tests.oracle import assert_same_rows

CASES = [
    (Li.listing_links, Li.LISTING_LINKS_SQL),
    (Li.latest_quarter_archives, Li.LATEST_QUARTER_ARCHIVES_SQL),
    (I.latest_archives, I.LATEST_ARCHIVES_SQL),
    (I.scan_archives, I.SCAN_ARCHIVES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_matches_oracle_sql(spark, request, scale, query, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(query(spark, folder), folder, sql)


def test_link_kinds(spark):
    html = ("<a href='2025/'>y</a><A HREF=\" 1T2025.zip \">z</A><a href='../'>p</a>"
            "<a href=\"1T2025.ZIP\">u</a><a href='1T2025_retificado.zip'>r</a><a name='x'>no href</a>"
            "<a href=\"?C=M&amp;O=A\">sort</a>")
    pages = spark.createDataFrame([("u/contabeis/", html)], "url string, html string")
    got = {r["link"]: r["kind"] for r in page_links(pages).collect()}
    assert got == {"2025/": "year", "1T2025.zip": "archive", "../": "other",
                   "1T2025.ZIP": "other", "1T2025_retificado.zip": "other", "?C=M&O=A": "other"}


def test_only_the_href_attribute_counts(spark):
    html = """<a data-href='2023/' href='2024/'>x</a><a title="see href='no/'" HREF = "2025/">y</a><a data-href="2022/">z</a>"""
    pages = spark.createDataFrame([("u/contabeis/", html)], "url string, html string")
    assert sorted(row["link"] for row in page_links(pages).collect()) == ["2024/", "2025/"]


def test_an_archive_in_two_folders_is_taken_from_the_newest(spark):
    years = "".join(f"<a href='{year}/'>" for year in (2024, 2025, 2023))
    pages = [("u/contabeis/", years), *((f"u/contabeis/{year}/", "<a href='4T2024.zip'>") for year in (2024, 2025, 2023))]
    found = latest_site_archives(spark.createDataFrame(pages, "url string, html string"))
    assert [row.url for row in found.collect()] == ["u/contabeis/2025/4T2024.zip"]
