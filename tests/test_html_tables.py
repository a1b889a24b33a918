"""Table extraction from stored pages built by the tests."""

from __future__ import annotations

import datetime as dt

from starforge.sources.code_lists import CodeListPages, continent_codes, country_codes, home_states
from starforge.sources.html_tables import extract_html_tables

PAGE = """<html><head><script>var t='<table><tr><td>no</td></tr></table>';</script>
<style>td { color: red }</style></head><body>
<!-- <table><tr><td>commented</td></tr></table> -->
<table><tr><th>A</th><th>B &amp; C</th></tr>
<tr><td> x  <b>y</b> </td><td><a href="/z">&lt;z&gt; &#233;&#x41;</a></td></tr></table>
<TABLE class="k"><TR><TD>NA</TD></TR></TABLE>
</body></html>"""


def test_tables_rows_and_cells(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<p>no tables</p>")], "page_id bigint, html string")
    rows = [tuple(r) for r in extract_html_tables(pages).orderBy("table_no", "row_no").collect()]
    assert rows == [
        (1, 0, 0, ["A", "B & C"]),
        (1, 0, 1, ["x y", "<z> éA"]),
        (1, 1, 0, ["NA"]),
    ]


def test_code_lists_from_latest_fetch(spark):
    countries_old = "<table><tr><th>COUNTRY</th><th>ISO CODES</th></tr><tr><td>Old</td><td>OL / OLD</td></tr></table>"
    countries = (
        "<table><tr><td>decoy</td></tr></table>"
        "<table><tr><th>COUNTRY</th><th>COUNTRY CODE</th><th>ISO CODES</th></tr>"
        "<tr><td>Northern Reach</td><td>1</td><td>NA / NRA</td></tr>"
        "<tr><td>Plain</td><td>2</td><td>PL</td></tr></table>"
    )
    states = (
        "<table><tr><th>Code</th><th>State</th><th>Abbreviation</th><th>Alpha code</th></tr>"
        "<tr><td>1</td><td><a href='/s'>Wenae Province</a></td><td>W.</td><td>GB</td></tr></table>"
    )
    continents = "<table><tr><th>Code</th><th>Continent name</th></tr><tr><td>NA</td><td>North America</td></tr></table>"
    src = CodeListPages(
        countries_url="c", countries_table=1, states_url="s", continents_url="k"
    )
    t0, t1 = dt.datetime(2015, 1, 1), dt.datetime(2016, 1, 1)
    pages = spark.createDataFrame(
        [(1, "c", t0, countries_old), (2, "c", t1, countries), (3, "s", t1, states), (4, "k", t1, continents)],
        "page_id bigint, url string, fetched_at timestamp, html string",
    )
    assert sorted(tuple(r) for r in country_codes(pages, src).collect()) == [
        ("Northern Reach", "NA"),
        ("Plain", "PL"),
    ]
    assert [tuple(r) for r in home_states(pages, src).collect()] == [("Wenae Province", "GB")]
    assert [tuple(r) for r in continent_codes(pages, src).collect()] == [("NA", "North America")]


def _python_tables(html):
    """Tables, rows and cell texts found by the standard library's HTML parser."""
    import re
    from html.parser import HTMLParser

    class Collector(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.tables, self.row, self.cell, self.hidden = [], None, None, 0

        def handle_starttag(self, tag, attrs):
            if tag in ("script", "style"):
                self.hidden += 1
            elif self.hidden:
                return
            elif tag == "table":
                self.tables.append([])
            elif tag == "tr" and self.tables:
                self.row = []
            elif tag in ("td", "th") and self.row is not None:
                self.cell = []

        def handle_endtag(self, tag):
            if tag in ("script", "style"):
                self.hidden -= 1
            elif self.hidden:
                return
            elif tag in ("td", "th") and self.cell is not None:
                self.row.append(re.sub(r"\s+", " ", "".join(self.cell)).strip())
                self.cell = None
            elif tag == "tr" and self.row is not None:
                self.tables[-1].append(self.row)
                self.row = None

        def handle_data(self, data):
            if not self.hidden and self.cell is not None:
                self.cell.append(data)

    parser = Collector()
    parser.feed(html)
    return parser.tables


def test_extractor_matches_the_standard_html_parser(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/code_pages.parquet")
    want = {}
    for r in pages.collect():
        for t, rows in enumerate(_python_tables(r.html)):
            for i, cells in enumerate(rows):
                want[(r.page_id, t, i)] = cells
    got = {(r.page_id, r.table_no, r.row_no): list(r.cells) for r in extract_html_tables(pages).collect()}
    assert got == want


def test_references_are_decoded_once_and_never_fail(spark):
    from starforge.sources.html_tables import cell_text

    cases = {
        "caf&eacute;": "café", "&#38;lt;": "&lt;", "a&#160;&nbsp; b": "a b", "&#1234567;": "&#1234567;",
        "&#xD800;": "&#xD800;", "&unknown;": "&unknown;", "&#x1F600;&amp;": "😀&",
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    assert {r.raw: r.text for r in df.select("raw", cell_text(df.raw).alias("text")).collect()} == cases
