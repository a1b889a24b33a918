"""The fact's file layout: nothing is lost, files are of like size, and filters skip most of them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starforge.plans.layout import files_per_value, write_for_two_filters


def test_filters_on_either_column_read_few_files(spark, scratch):
    draw = random.Random(1)
    # A third of all rows have one port, and a tenth have one port and day.
    port = lambda: None if draw.random() < 0.02 else "HOT" if draw.random() < 0.33 else f"P{int(draw.random() ** 2 * 90):02}"
    rows = [(i, port(), draw.randrange(300) if draw.random() < 0.98 else None) for i in range(36_000)]
    rows += [(i, "ONE", 7) for i in range(4_000)] + rows[:500]
    table = spark.createDataFrame(rows, "id int, port string, day int")
    write_for_two_filters(table, f"{scratch}/t", "port", "day", files=64)
    stored = spark.read.parquet(f"{scratch}/t")
    assert sorted(map(repr, map(tuple, stored.collect()))) == sorted(map(repr, rows))
    sizes = [r[1] for r in stored.groupBy(F.col("_metadata.file_path")).count().collect()]
    assert len(sizes) == 64 and max(sizes) <= 2 * len(rows) / 64
    found = files_per_value(stored, ("port", "day")).collect()
    for column, place in (("port", 1), ("day", 2)):
        own = {r.filter_value: r for r in found if r.filter_column == column}
        assert {v: r.fact_rows for v, r in own.items()} == {
            str(v): n for v in {r[place] for r in rows} - {None} if (n := sum(r[place] == v for r in rows))
        }
        assert sum(r.files_read for r in own.values()) / len(own) < 64 / 3
        assert min(r.files_read for r in own.values()) >= 1


def test_small_and_empty_tables(spark, scratch):
    for name, rows in (("few", [("A", 1), ("A", 1), (None, None)]), ("none", [])):
        write_for_two_filters(spark.createDataFrame(rows, "port string, day int"), f"{scratch}/{name}", "port", "day")
        stored = spark.read.schema("port string, day int").parquet(f"{scratch}/{name}")
        assert stored.count() == len(rows)
