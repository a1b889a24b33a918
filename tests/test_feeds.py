"""The watch on the landing feed, against counts in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from starforge.plans.feeds import landing_drift, port_hourly_load


def test_hours_do_not_depend_on_the_time_zone(spark):
    start = datetime(2016, 4, 1, 22, 10, tzinfo=timezone.utc)
    rows = [(port, start + timedelta(minutes=25 * i)) for i, port in enumerate(["NYC", None, "NYC", "MIA", None, "NYC"] * 3)]
    rows += rows[:4]
    expected = Counter((p, int(t.timestamp()) // 3600 * 3600) for p, t in rows)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # half an hour off
        found = port_hourly_load(spark.createDataFrame(rows, "i94port string, ingested_at timestamp"))
        found = found.selectExpr("port_code", "unix_seconds(landing_hour)", "landed_rows").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {(p, t): n for p, t, n in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("times", [1, 2])
def test_drift_matches_plain_counts(spark, times):
    draw = random.Random(5)
    files = {f"f{i}": [(draw.choice([None, "A", "B", "a", f"N{i}"]), draw.choice([None, 0.0, -0.0, 1.0, float(i)])) for _ in range(40 + i)] for i in range(5)}
    files["f2"] = [("Z", 99.0)] * 3
    rows = [(name, *r) for name, own in files.items() for r in own * (times if name == "f3" else 1)] + [(None, "Q", 5.0)]
    table = spark.createDataFrame(rows, "source_file string, port string, mode double")
    found = {(r.source_file, r.column_name): r[2:] for r in landing_drift(table, ("port", "mode")).collect()}
    assert len(found) == 8
    names = sorted(files)
    for k in range(1, 5):
        for at, column in enumerate(("port", "mode")):
            old, new = (Counter(r[at] for r in files[names[i]]) for i in (k - 1, k))
            drift = sum(abs(new[v] / new.total() - old[v] / old.total()) for v in old | new) / 2
            fresh = set(new) - {None} - {r[at] for n in names[:k] for r in files[n]}
            assert found[names[k], column] == (names[k - 1], pytest.approx(drift), len(fresh))


def test_no_files(spark):
    assert landing_drift(spark.createDataFrame([], "source_file string, port string"), ("port",)).collect() == []
