"""Column expressions on edge values; none may raise on dirty input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starforge.functions import (
    digits_only_long,
    first_token,
    normalize_name,
    region_suffix,
    sas_date,
    split_coordinate,
    strict_date,
    truncate_long,
    utc_date,
    whole_number_text,
)


def _values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_region_suffix(spark):
    rows = [("US-CA",), ("GB-U-A",), ("XX",), ("US-",), (None,)]
    assert _values(spark, rows, "r string", region_suffix("r")) == ["CA", "U-A", "", "", None]


def test_sas_date(spark):
    rows = [(0.0,), (20545.0,), (-0.5,), (float("nan"),), (None,), (1e12,)]
    assert _values(spark, rows, "d double", sas_date("d")) == [
        dt.date(1960, 1, 1),
        dt.date(2016, 4, 1),
        dt.date(1959, 12, 31),
        None,
        None,
        None,
    ]


def test_strict_dates(spark):
    rows = [("12319999",), ("D/S",), ("02302016",), ("0611201",), ("00000000",), ("  /  /  ",), (None,)]
    assert _values(spark, rows, "s string", strict_date("s", "MMddyyyy")) == [
        dt.date(9999, 12, 31),
        None,
        None,
        None,
        None,
        None,
        None,
    ]
    assert _values(spark, [("20160401",), ("2016041",)], "s string", strict_date("s", "yyyyMMdd")) == [
        dt.date(2016, 4, 1),
        None,
    ]


def test_whole_number_text_and_truncation(spark):
    rows = [(582.0,), (2.9,), (-0.5,), (float("nan"),), (None,), (5e10,)]
    assert _values(spark, rows, "x double", whole_number_text("x")) == [
        "582",
        "2",
        "0",
        None,
        None,
        "50000000000",
    ]
    assert _values(spark, [(5e10,), (12.5,)], "x double", truncate_long("x")) == [50000000000, 12]


def test_digits_only(spark):
    rows = [("XM01",), ("700460",), ("",), (None,), ("99999999999999999999999",)]
    assert _values(spark, rows, "s string", digits_only_long("s")) == [None, 700460, None, None, None]


def test_coordinates_and_tokens(spark):
    rows = [("-74.5, 40.25",), ("1.0",), (None,), ("x, y",)]
    assert _values(spark, rows, "c string", split_coordinate("c", 0)) == [-74.5, 1.0, None, None]
    assert _values(spark, rows, "c string", split_coordinate("c", 1)) == [40.25, None, None, None]
    assert _values(spark, [("US / USA",), ("NA",), ("NA / NAM",)], "c string", first_token("c")) == [
        "US",
        "NA",
        "NA",
    ]


def test_calendar_parts_of_an_iso_week_edge(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 3),)], "d date")
    r = df.select(F.year("d"), F.weekofyear("d"), F.dayofweek("d")).first()
    assert tuple(r) == (2016, 53, 1)


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2016, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(utc_date("t")).first()[0] == dt.date(2016, 1, 1)


def test_normalize_name(spark):
    rows = [("  Xland\t of  the North ",), ("RAGAR ",)]
    assert _values(spark, rows, "c string", normalize_name("c")) == ["XLAND OF THE NORTH", "RAGAR"]


def test_only_decimal_text_is_a_number(spark):
    from starforge.functions import digits_only_long, text_number

    texts = ["12", " -1.5e3 ", ".5", "7.", "12d", "1e3f", "Infinity", "NaN", "", "1,5", "0x1", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(text_number("t")).collect()
    assert [r[0] for r in got] == [12.0, -1500.0, 0.5, 7.0] + [None] * 8
    digits = spark.createDataFrame([("123",), ("123\n",)], "t string").select(digits_only_long("t")).collect()
    assert [r[0] for r in digits] == [123, None]
