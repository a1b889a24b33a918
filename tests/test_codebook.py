"""Codebook parsing on small invented codebooks."""

from __future__ import annotations

import datetime as dt

from starforge.sources.codebook import (
    current_entries,
    drop_invalid_labels,
    extract_codebook_entries,
)

# An invented codebook with the layouts real ones use: bare and quoted codes,
# tabs round '=', a doubled quote, '=' inside quotes, a tab-only line inside a
# block, a repeated code and entries inside a comment.
SAMPLE = (
    "/* ORIGIN & HOME - country codes */\n"
    "  value places\n"
    "   7 =  'NORTHLAND '\n"
    "   8 =  'SOUTHLAND by air (no land arrivals)'\n"
    "\t\n"
    "   0  = 'INVALID: NOWHERE' ;\n"
    "   8\t=\t'SOUTHLAND'\n"
    "\n"
    "/* PORT - entry points */\n"
    "  value $ports\n"
    "   'P1 ' = 'O''HARA, ZZ   '\n"
    "   '007' = 'No PORT Code (7)'\n"
    "   'EQ'='A=B'\n"
    ";\n"
    "\n"
    "/* PURPOSE - categories:\n"
    "   1 = Work\n"
    "   2 = Leisure ;\n"
    "*/\n"
    "\n"
    "/* NOTHING - a block without entries */\n"
)


def _pairs(df):
    return {(r["attribute"], r["code"]): r["label"] for r in df.collect()}


def test_entries_of_all_blocks(spark):
    books = spark.createDataFrame([(1, SAMPLE)], "codebook_id bigint, text string")
    pairs = _pairs(extract_codebook_entries(books))
    assert pairs == {
        ("ORIGIN", "7"): "NORTHLAND",
        ("ORIGIN", "8"): "SOUTHLAND",
        ("ORIGIN", "0"): "INVALID: NOWHERE",
        ("HOME", "7"): "NORTHLAND",
        ("HOME", "8"): "SOUTHLAND",
        ("HOME", "0"): "INVALID: NOWHERE",
        ("PORT", "P1"): "O'HARA, ZZ",
        ("PORT", "007"): "No PORT Code (7)",
        ("PORT", "EQ"): "A=B",
        ("PURPOSE", "1"): "Work",
        ("PURPOSE", "2"): "Leisure",
    }


def test_crlf_line_ends_parse_the_same(spark):
    books = spark.createDataFrame(
        [(1, SAMPLE), (2, SAMPLE.replace("\n", "\r\n"))], "codebook_id bigint, text string"
    )
    rows = extract_codebook_entries(books).collect()
    first = {(r["attribute"], r["code"], r["label"]) for r in rows if r["codebook_id"] == 1}
    second = {(r["attribute"], r["code"], r["label"]) for r in rows if r["codebook_id"] == 2}
    assert first == second and len(first) == 11


def test_cleaning_drops_invalid_labels(spark):
    books = spark.createDataFrame([(1, SAMPLE)], "codebook_id bigint, text string")
    kept = drop_invalid_labels(extract_codebook_entries(books))
    codes = {(r["attribute"], r["code"]) for r in kept.collect()}
    assert ("ORIGIN", "0") not in codes and ("PORT", "007") not in codes
    assert ("PORT", "P1") in codes


def test_current_revision_wins(spark):
    old = SAMPLE.replace("NORTHLAND", "OLDLAND")
    books = spark.createDataFrame(
        [(1, old, dt.date(2015, 1, 1)), (2, SAMPLE, dt.date(2016, 1, 1))],
        "codebook_id bigint, text string, revised_on date",
    )
    pairs = _pairs(current_entries(books))
    assert pairs[("ORIGIN", "7")] == "NORTHLAND"


def test_real_codebook_blocks(spark, sf001):
    books = spark.read.parquet(f"{sf001}/codebook_texts.parquet")
    entries = current_entries(books)
    by_attr = {r[0]: r[1] for r in entries.groupBy("attribute").count().collect()}
    assert by_attr["I94MODE"] == 4 and by_attr["I94VISA"] == 3
    assert by_attr["I94CIT"] == by_attr["I94RES"]
    labels = _pairs(entries)
    assert labels[("I94VISA", "2")] == "Pleasure"
    assert labels[("I94ADDR", "99")] == "All Other Codes"


def _python_entries(codebook_id, text):
    """The codebook rules applied line by line in plain Python."""
    import re

    lines = re.sub(r"\r(?=\n|$)", "", text).split("\n")
    blocks, current = [], []
    for line in lines:
        if line == "":
            if current:
                blocks.append(current)
            current = []
        else:
            current.append(line)
    if current:
        blocks.append(current)

    def side(s):
        if "'" in s:
            m = re.search(r"'((?:[^']|'')*)'", s)
            return (m.group(1) if m else "").replace("''", "'").strip(" \t")
        s = s.replace("\t", "")
        s = re.sub(r";\s*$", "", s)
        return s.strip(" ")

    out = {}
    for block in blocks:
        m = re.match(r"^\s*/\*(.*?) - ", block[0])
        attrs = [a.strip().upper() for a in re.split(r"[&,]", m.group(1))] if m else []
        attrs = [a for a in attrs if a]
        for line in block:
            m = re.match(r"(?s)^((?:[^'=]|'[^']*')*)=(.*)$", line)
            if not m:
                continue
            code, label = side(m.group(1)), side(m.group(2))
            for a in attrs:
                out[(codebook_id, a, code)] = label
    return out


def test_extractor_matches_a_line_by_line_parser(spark, sf001, data_root):
    import os

    for folder in (sf001, os.path.join(data_root, "odd")):
        if not os.path.isdir(folder):
            continue
        books = spark.read.parquet(f"{folder}/codebook_texts.parquet")
        want = {}
        for r in books.collect():
            want.update(_python_entries(r.codebook_id, r.text))
        got = {(r.codebook_id, r.attribute, r.code): r.label for r in extract_codebook_entries(books).collect()}
        assert got == want


def test_long_labels_do_not_overflow(spark):
    from starforge.sources.codebook import extract_codebook_entries

    label = "X" * 50_000
    text = f"/* I94CIT & I94RES - codes */\n   582 =  '{label}'\n;"
    df = spark.createDataFrame([("1", text)], "codebook_id string, text string")
    assert label in [r.label for r in extract_codebook_entries(df).collect()]
