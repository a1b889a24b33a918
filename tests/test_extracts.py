"""Staging of CSV extracts: nothing in a field is lost, and columns are found by their headers."""

from __future__ import annotations

import csv
import itertools

import pytest

from starforge.plans.dimensions import build_demographic
from starforge.sources.extracts import LAYOUTS, stage_extracts, staged_values
from starforge.sources.tables import read_table

ODD = [
    "", " x ", "a,b", "a;b", 'say "hi"', '"', "\\", 'end\\"', "two\nlines", "two\r\nlines", "cr\rhere", "\n", "007", "NA", "null",
    "é\U0001f600", "\t", "#1", "'q'",
]


def write(path: str, separator: str, header: list[str], rows: list[list], line_end: str = "\n") -> str:
    with open(path, "w", encoding="utf-8", newline="") as f:
        out = csv.writer(f, delimiter=separator, lineterminator=line_end)
        out.writerows([header, *rows])
    return path


def test_every_character_survives_in_any_column_order(spark, scratch):
    extracts, expected = {}, []
    for name, layout in LAYOUTS.items():
        headers = list(layout.headers.values())
        cells = itertools.cycle(ODD)
        rows = [[next(cells) for _ in headers] for _ in range(40)] * 2
        turned = [["more", *row[::-1]] for row in rows]
        extracts[name] = [
            write(f"{scratch}/{name}1.csv", layout.separator, headers, rows),
            write(f"{scratch}/{name}2.csv", layout.separator, ["Extra", *headers[::-1]], turned),
        ]
        expected += [(name, [v or None for v in row]) for row in rows * 2]
    stored = stage_extracts(spark, extracts, f"{scratch}/tables")
    assert {n: t.columns for n, t in stored.items()} == {n: list(layout.headers) for n, layout in LAYOUTS.items()}
    got = [tuple(r) for r in staged_values(stored).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_windows_line_ends(spark, scratch):
    layout = LAYOUTS["city_temperatures"]
    row = ["2001-01-01", "1.5", "", "A", "B\nC", "1N", "2E"]
    path = write(f"{scratch}/t.csv", ",", list(layout.headers.values()), [row] * 3, "\r\n")
    stored = stage_extracts(spark, {"city_temperatures": path}, f"{scratch}/tables")["city_temperatures"]
    assert [list(r) for r in stored.collect()] == [[v or None for v in row]] * 3


def test_a_missing_column_is_named(spark, scratch):
    path = write(f"{scratch}/t.csv", ",", ["dt", "City"], [["2001-01-01", "A"]])
    with pytest.raises(ValueError, match="AverageTemperature, .*Longitude"):
        stage_extracts(spark, {"city_temperatures": path}, f"{scratch}/tables")


def test_builders_read_the_staged_tables(spark, sf001, scratch):
    table, layout = read_table(spark, sf001, "city_demographics"), LAYOUTS["city_demographics"]
    path = write(f"{scratch}/d.csv", ";", list(layout.headers.values()), [list(r) for r in table.collect()])
    stage_extracts(spark, {"city_demographics": path}, f"{scratch}/tables")
    staged = build_demographic(read_table(spark, f"{scratch}/tables", "city_demographics"))
    assert sorted(staged.collect()) == sorted(build_demographic(table).collect())
