"""The warehouse run, storage round trips and the quality checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.operators.quality import (
    QualityGateError,
    column_violations,
    dangling_foreign_keys,
    duplicate_keys,
    enforce_quality_gate,
    quality_report,
)
from starforge.plans import warehouse
from starforge.sources.staging import uniform_missing


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rerun_writes_identical_tables(spark, sf0001, scratch):
    inputs = jobs._inputs(spark, sf0001)
    first = warehouse.build_warehouse(spark, inputs, f"{scratch}/a")
    second = warehouse.build_warehouse(spark, jobs._inputs(spark, sf0001), f"{scratch}/b")
    assert _rows(first) == _rows(second)
    counts = dict(_rows(first))
    assert set(counts) == set(warehouse.WAREHOUSE_TABLES)
    assert counts["immigrant_application"] == spark.read.parquet(f"{sf0001}/arrival_records.parquet").count()
    a, b = warehouse.read_warehouse(spark, f"{scratch}/a"), warehouse.read_warehouse(spark, f"{scratch}/b")
    for name in warehouse.WAREHOUSE_TABLES:
        assert _rows(a[name]) == _rows(b[name]), name
    assert os.listdir(f"{scratch}/a/_staging") == []
    fact = a["immigrant_application"]
    assert fact.where(F.col("visa_id").isNull() | F.col("status_flag_id").isNull() | F.col("arrival_mode_id").isNull()).count() == 0


def test_failed_gate_replaces_nothing(spark, sf0001, scratch):
    out = f"{scratch}/out"
    marker = spark.createDataFrame([("kept",)], "v string")
    marker.write.parquet(f"{out}/us_states")
    inputs = jobs._inputs(spark, sf0001)
    # Without the states page, us_states is empty and must fail the gate.
    inputs.code_pages = inputs.code_pages.where(~F.col("url").contains("states"))
    with pytest.raises(QualityGateError, match="us_states"):
        warehouse.build_warehouse(spark, inputs, out)
    assert [r["v"] for r in spark.read.parquet(f"{out}/us_states").collect()] == ["kept"]
    assert not os.path.exists(f"{out}/visa")


def test_partitioned_temperature_round_trip(spark, scratch):
    names = ["Xland", "XLAND ", "", "a/b", "Été", "123", "x=y", "two  spaces", "50%"]
    rows = [(n, 2000, m, float(m), 0.5, i * 12 + m) for i, n in enumerate(names) for m in (1, 2)]
    df = spark.createDataFrame(
        rows,
        "country string, year int, month int, average_temperature double, "
        "average_temperature_uncertainty double, temperature_id bigint",
    )
    stored = warehouse.write_partitioned_temperature(spark, df, f"{scratch}/t")
    assert _rows(stored) == _rows(df)
    per = dict(_rows(warehouse.rows_per_country(stored)))
    assert per == {n: 2 for n in names}


def test_publish_replaces_whole_folders(spark, scratch):
    df = spark.createDataFrame([(i,) for i in range(10)], "v int").repartition(3)
    tables = {"visa": df}
    warehouse.publish_tables(spark, tables, f"{scratch}/target")
    report = warehouse.publish_tables(spark, tables, f"{scratch}/target")
    assert _rows(report) == [("visa", 10)]
    assert spark.read.parquet(f"{scratch}/target/visa").count() == 10


def test_quality_checks_report_planted_violations(spark):
    good = spark.createDataFrame([(1, "a"), (2, "b")], "visa_id int, visa_type string")
    dup = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "visa_id int, visa_type string")
    empty = spark.createDataFrame([], "visa_id int, visa_type string")
    keys = {"good": "visa_id", "dup": "visa_id", "empty": "visa_id"}
    report = {
        (r["table_name"], r["check"]): r["violations"]
        for r in quality_report({"good": good, "dup": dup, "empty": empty}, keys).collect()
    }
    assert report == {
        ("good", "not_empty"): 0,
        ("good", "key_not_null"): 0,
        ("dup", "not_empty"): 0,
        ("dup", "key_not_null"): 1,
        ("empty", "not_empty"): 1,
        ("empty", "key_not_null"): 0,
    }
    with pytest.raises(QualityGateError):
        enforce_quality_gate(quality_report({"dup": dup}, keys))
    dups = _rows(duplicate_keys({"dup": dup, "good": good}, keys, ()))
    assert dups == [("dup", "visa_id", "1", 2)]


def test_dangling_foreign_keys_and_column_checks(spark):
    fact = spark.createDataFrame(
        [(1, dt.date(2016, 1, 1)), (9, dt.date(2016, 1, 2)), (9, None), (None, dt.date(2016, 1, 2))],
        "visa_id int, arrival_date date",
    )
    visa = spark.createDataFrame([(1, "WTX")], "visa_id int, visa_type string")
    date = spark.createDataFrame([(dt.date(2016, 1, 1),)], "date date")
    fks = (("visa_id", "visa", "visa_id"), ("arrival_date", "date", "date"))
    got = _rows(dangling_foreign_keys(fact, {"visa": visa, "date": date}, fks))
    assert got == [("arrival_date", "2016-01-02", 2), ("visa_id", "9", 2)]
    declared = {"visa": [("visa_id", "integer", True), ("visa_type", "varchar(2)", False)]}
    checks = _rows(column_violations({"visa": visa}, declared))
    assert checks == [("visa", "visa_id", "not_null", None, 0), ("visa", "visa_type", "max_length", 2, 1)]


def test_uniform_missing_values(spark):
    df = spark.createDataFrame(
        [(float("nan"), " \t\r\n", " a ", "é"), (1.0, "", "x", None)], "d double, s string, t string, u string"
    )
    got = [tuple(r) for r in uniform_missing(df).collect()]
    assert got == [(None, None, " a ", "é"), (1.0, None, "x", None)]


def test_one_pass_dimensions_equal_separate_builds(spark, sf001):
    from starforge.plans import dimensions
    from starforge.sources.codebook import current_entries

    records = spark.read.parquet(f"{sf001}/arrival_records.parquet")
    entries = current_entries(spark.read.parquet(f"{sf001}/codebook_texts.parquet"))
    observed = dimensions.build_observed_dimensions(records, entries)
    assert _rows(observed["visa"]) == _rows(dimensions.build_visa(records, entries))
    assert _rows(observed["status_flag"]) == _rows(dimensions.build_status_flag(records))
    assert _rows(observed["arrival_mode"]) == _rows(dimensions.build_arrival_mode(records, entries))
    assert _rows(observed["date"]) == _rows(dimensions.build_date(records))
