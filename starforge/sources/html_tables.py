"""Tables of stored web pages as rows of cell texts.

Code lists (countries, states, continents) come from web pages that are
fetched and stored as rows ``(page_id, url, fetched_at, html)``.  Extraction
is a DataFrame job over that column: scripts, styles and comments are removed,
tables, rows and cells are cut out with ``regexp_extract_all`` and numbered
with ``posexplode``, and cell markup is stripped and entities decoded with
built-in string functions.  Flat tables are supported; nested tables and
spanning cells are not.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
_TABLE = r"(?is)<table\b.*?</table\s*>"
_ROW = r"(?is)<tr\b.*?</tr\s*>"
_CELL = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]\s*>"

# A character reference: a decimal or hexadecimal code point, or a name.
_REFERENCE = r"&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{0,31});"

# What the named references of HTML stand for, by name.
_NAMED = json.dumps({name[:-1]: text for name, text in html5.items() if name.endswith(";")})


def decode_references(text: Column) -> Column:
    """``text`` with each character reference decoded once; unknown ones stay as they are."""

    def decoded(ref: Column) -> Column:
        hexadecimal = F.conv(F.substring(ref, 3, 8), 16, 10)
        decimal = F.substring(ref, 2, 8)
        code = F.when(F.lower(F.substring(ref, 2, 1)) == "x", hexadecimal).otherwise(decimal).try_cast("bigint")
        valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        char = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
        named = F.try_element_at(F.from_json(F.lit(_NAMED), "map<string,string>"), ref)
        found = F.when(ref.startswith("#"), char).otherwise(named)
        return F.coalesce(found, F.concat(F.lit("&"), ref, F.lit(";")))

    between = F.split(text, _REFERENCE, -1)
    references = F.transform(F.regexp_extract_all(text, F.lit(_REFERENCE), F.lit(1)), decoded)
    return F.array_join(F.zip_with(between, references, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def cell_text(raw: Column) -> Column:
    """Visible text of a cell: tags removed, references decoded, spaces collapsed."""
    t = F.regexp_replace(raw, r"(?s)<[^>]*>", "")
    t = F.when(t.contains("&"), decode_references(t)).otherwise(t)
    return F.trim(F.regexp_replace(t, r"[\s\u00a0]+", " "))


def extract_html_tables(pages: DataFrame) -> DataFrame:
    """Every table row of every stored page.

    ``pages`` needs ``page_id`` and ``html``.  Returns ``(page_id, table_no,
    row_no, cells)``: tables are numbered 0, 1, ... in document order per page
    and rows 0, 1, ... within their table, header rows included.
    """
    visible = F.regexp_replace(F.col("html"), _HIDDEN, "")
    tables = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.posexplode(F.regexp_extract_all(visible, F.lit(_TABLE), 0)).alias(
            "table_no", "table_html"
        ),
    )
    rows = tables.select(
        "page_id",
        "table_no",
        F.posexplode(F.regexp_extract_all("table_html", F.lit(_ROW), 0)).alias(
            "row_no", "row_html"
        ),
    )
    return rows.select(
        "page_id",
        F.col("table_no").cast("int").alias("table_no"),
        F.col("row_no").cast("int").alias("row_no"),
        F.transform(F.regexp_extract_all("row_html", F.lit(_CELL), 1), cell_text).alias("cells"),
    )


def latest_fetch(pages: DataFrame, url: str) -> DataFrame:
    """The most recent fetch (greatest ``fetched_at``) of ``url``."""
    of_url = pages.where(F.col("url") == url)
    latest = of_url.groupBy().agg(F.max_by("page_id", "fetched_at").alias("page_id"))
    return of_url.join(latest, "page_id", "left_semi")


def page_table(pages: DataFrame, url: str, table_no: int, columns: dict[str, str]) -> DataFrame:
    """Data rows of table ``table_no`` of the latest fetch of ``url``.

    ``columns`` maps output names to header texts; each output column is the
    cell under that header.  The header is the table's first row and is not
    returned.
    """
    rows = extract_html_tables(latest_fetch(pages, url)).where(F.col("table_no") == table_no)
    header = rows.where(F.col("row_no") == 0).select(
        "page_id", "table_no", F.col("cells").alias("header")
    )
    body = rows.where(F.col("row_no") > 0).join(header, ["page_id", "table_no"])
    def under(text: str) -> Column:
        position = F.array_position("header", F.lit(text)).cast("int")
        return F.when(position > 0, F.try_element_at("cells", position))

    return body.select(*[under(text).alias(name) for name, text in columns.items()])
