"""Delimited-text readers: missing values and round trips through Spark's CSV writer."""

from __future__ import annotations

import os

from starforge.sources.files import read_delimited, write_parquet


def test_missing_values_and_na_text(spark, scratch):
    path = os.path.join(scratch, "a.csv")
    with open(path, "w") as f:
        f.write('code,name,note\nNA,North America,\n"",x,""\nEU,"A, B",z\n')
    rows = [tuple(r) for r in read_delimited(spark, path).collect()]
    assert rows == [("NA", "North America", None), (None, "x", None), ("EU", "A, B", "z")]


def test_semicolon_headers_with_spaces(spark, scratch):
    path = os.path.join(scratch, "d.csv")
    with open(path, "w") as f:
        f.write("City;State Code;Foreign-born\nX;GB;12.0\n")
    df = read_delimited(spark, path, sep=";")
    assert df.columns == ["City", "State Code", "Foreign-born"]
    assert [tuple(r) for r in df.collect()] == [("X", "GB", "12.0")]


def test_round_trip_of_a_raw_table(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/city_demographics.parquet")
    table.write.option("header", True).option("sep", ";").csv(f"{scratch}/demo")
    back = read_delimited(spark, f"{scratch}/demo", sep=";")
    assert back.columns == table.columns
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, table.collect()), key=repr)
    write_parquet(back, f"{scratch}/demo_parquet")
    assert spark.read.parquet(f"{scratch}/demo_parquet").count() == table.count()


def test_staging_reads_landed_files_with_the_declared_schema(spark, scratch):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from starforge.sources.staging import stage_arrival_records
    from starforge.sources.tables import ARRIVAL_COLUMNS

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    ts = pa.array([dt.datetime(2016, 1, 2, tzinfo=dt.timezone.utc)] * 2, type=pa.timestamp("us", tz="UTC"))
    # One file lacks most record columns and carries an extra one.
    pq.write_table(
        pa.table({"cicid": [1.0, 2.0], "i94port": ["AB ", "\t"], "extra": [1, 2], "source_file": ["a", "a"], "ingested_at": ts}),
        os.path.join(landing, "a.parquet"),
    )
    pq.write_table(
        pa.table({"cicid": [3.0, float("nan")], "gender": ["", "F"], "source_file": ["b", "b"], "ingested_at": ts}),
        os.path.join(landing, "b.parquet"),
    )
    staged = stage_arrival_records(spark, landing, os.path.join(scratch, "staged"))
    assert tuple(staged.columns) == ARRIVAL_COLUMNS
    rows = sorted(staged.collect(), key=lambda r: (r.source_file, r.cicid is None, r.cicid or 0))
    assert [(r.cicid, r.i94port, r.gender) for r in rows] == [
        (1.0, "AB ", None),
        (2.0, None, None),
        (3.0, None, None),
        (None, None, "F"),
    ]
    assert all(r.i94yr is None for r in rows)
