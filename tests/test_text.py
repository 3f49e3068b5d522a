"""Text queries without reference SQL, checked against plain-Python versions."""

from __future__ import annotations

import os
import re
from urllib.parse import urlsplit

import pyarrow.parquet as pq

from cohort_spark.plans import text as X


def _pages(path):
    return pq.read_table(os.path.join(path, "pages.parquet")).to_pylist()


def test_schema_catalog_lists_every_column(spark, sf001):
    rows = X.schema_catalog(spark, sf001).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append(r)
    assert len(by_table) == 12
    vc = {r["column_name"]: r for r in by_table["variant_calls"]}
    assert vc["information"]["data_type"] == "map<string,string>"
    assert vc["alternate_alleles"]["data_type"] == "array<string>"
    assert vc["annotations"]["data_type"].startswith("struct<vep:array<struct<symbol:string")
    assert [r["ordinal"] for r in by_table["vcf_lines"]] == [1, 2, 3]
    assert all(r["comment"] is None for r in rows)


def test_pages_for_domain(spark, odd_dir):
    pages = _pages(odd_dir)
    exp = []
    for p in sorted(pages, key=lambda p: p["page_id"]):
        host = (urlsplit(p["url"]).hostname or "") if p["url"] else ""
        if host == "example.org" or host.endswith(".example.org"):
            exp.append(p["page_id"])
    got = [r["page_id"] for r in X.pages_for_domain(spark, odd_dir).collect()]
    assert got == exp[:3]


def python_pdf_link(url, html):
    links = [m[1:-1] for m in re.findall(r"""(?i)href\s*=\s*("[^"]*"|'[^']*')""", html or "")]
    pdf = next((v for v in links if v.lower().endswith(".pdf")), None)
    if pdf is None:
        return None
    parts = urlsplit(url)
    if pdf.startswith(("http://", "https://")):
        return pdf
    if pdf.startswith("//"):
        return parts.scheme + ":" + pdf
    if pdf.startswith("/"):
        return f"{parts.scheme}://{parts.hostname}{pdf}"
    return url[: url.rfind("/") + 1] + pdf


def test_page_pdf_links(spark, sf001):
    # Made-up pages for the test: every link form, odd quoting, upper-case suffix, no link.
    rows = [
        (1, "https://a.example.org/x/page.html", '<a href="/docs/one.pdf">1</a><a href="two.pdf">2</a>'),
        (2, "http://b.example.org/dir/sub/", "<a href='report.PDF'>r</a>"),
        (3, "https://c.example.org/p", '<a HREF = "//cdn.example.org/f.pdf">c</a>'),
        (4, "https://d.example.org/p", '<a href="https://e.example.org/z.pdf?x">no</a><a href="http://e.example.org/z.pdf">y</a>'),
        (5, "https://f.example.org/p", '<a href="/a.html">none</a>'),
        (6, "https://g.example.org/p", None),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["pdf_url"] for r in X.first_pdf_links(df).collect()}
    exp = {i: python_pdf_link(u, h) for i, u, h in rows if python_pdf_link(u, h)}
    assert got == exp
    assert set(exp) == {1, 2, 3, 4}
    assert X.page_pdf_links(spark, sf001).count() == sum(1 for p in _pages(sf001) if python_pdf_link(p["url"], p["html"]))


def test_condition_words_are_whole():
    import regex

    from cohort_spark.plans.text import CONDITION_GROUPS, _word_pattern

    pat = regex.compile(_word_pattern(dict(CONDITION_GROUPS)["eye_ear"]))
    # Made-up phrases for the test.
    assert pat.search("my left ear hurts")
    assert not pat.search("my heart and this year")


def test_only_href_attributes_are_links(spark):
    # Made-up pages: a data attribute is no link, an attribute at the start of a line is one.
    pages = [(1, "https://a.org/x/", '<a data-href="no.pdf" href="yes.pdf">'), (2, "https://a.org/", '<a\nHREF = \'/top.PDF\'>'), (3, "https://a.org/", '<a data-href="no.pdf">')]
    got = X.first_pdf_links(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {tuple(r) for r in got} == {(1, "https://a.org/x/yes.pdf"), (2, "https://a.org/top.PDF")}
