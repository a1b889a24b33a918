"""The history of records as of any moment, whatever the order in which rows landed."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from starforge.plans import history
from starforge.sources.tables import ARRIVAL_RECORD_SCHEMA

UTC = dt.timezone.utc


def rows(n: int) -> list[tuple]:
    """Landed rows of a few record ids over four months, with repeats and equal landing times."""
    draw = random.Random(5)
    out = []
    for _ in range(n):
        landed = dt.datetime(2016, draw.randrange(1, 5), draw.choice([1, 15, 28]), draw.choice([0, 23]), tzinfo=UTC)
        values = dict.fromkeys(ARRIVAL_RECORD_SCHEMA.names) | {
            "cicid": float(draw.randrange(12)), "gender": draw.choice(["F", "M", None]), "source_file": "f", "ingested_at": landed,
        }
        out.append(tuple(values.values()))
    return out


def key(row) -> str:
    return repr([v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in row])


@pytest.fixture(scope="module")
def landed():
    return rows(150)


def test_reading_as_of_a_moment_gives_what_was_known_then(spark, scratch, landed):
    table = spark.createDataFrame(landed, ARRIVAL_RECORD_SCHEMA)
    history.store_history(history.record_history(table), f"{scratch}/history")
    at, who = ARRIVAL_RECORD_SCHEMA.names.index("ingested_at"), 0
    for moment in (dt.datetime(2015, 1, 1, tzinfo=UTC), dt.datetime(2016, 2, 15, tzinfo=UTC), dt.datetime(2016, 3, 1, 0, 30, tzinfo=UTC), dt.datetime(2020, 1, 1, tzinfo=UTC)):
        so_far = {r for r in landed if r[at] <= moment}
        latest = {r[who]: max(q[at] for q in so_far if q[who] == r[who]) for r in so_far}
        expected = [(r[who], r[12 + 10], r[at]) for r in so_far if r[at] == latest[r[who]]]
        known = history.records_as_of(spark, f"{scratch}/history", moment)
        got = [(r.cicid, r.gender, r.valid_from.astimezone(UTC)) for r in known.collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_reading_as_of_a_moment_skips_ended_months(spark, scratch, landed):
    history.store_history(history.record_history(spark.createDataFrame(landed, ARRIVAL_RECORD_SCHEMA)), f"{scratch}/history")
    files = lambda moment: {f.split("ended_month=")[1][:7] for f in history.records_as_of(spark, f"{scratch}/history", moment)
                            .selectExpr("_metadata.file_path").distinct().toPandas()["file_path"]}
    assert "2016-02" in files(dt.datetime(2016, 2, 10, tzinfo=UTC))
    assert files(dt.datetime(2020, 1, 1, tzinfo=UTC)) == {"current"}


def test_late_rows_split_periods(spark, landed):
    whole = history.record_history(spark.createDataFrame(landed, ARRIVAL_RECORD_SCHEMA)).collect()
    for order in (1, 2):
        mixed = random.Random(order).sample(landed, len(landed))
        first, late = (spark.createDataFrame(part, ARRIVAL_RECORD_SCHEMA) for part in (mixed[:130], mixed[130:]))
        extended = history.extend_history(history.record_history(first), late).collect()
        assert sorted(map(key, extended)) == sorted(map(key, whole))


def test_empty_history(spark, scratch):
    history.store_history(history.record_history(spark.createDataFrame([], ARRIVAL_RECORD_SCHEMA)), f"{scratch}/history")
    assert history.read_history(spark, f"{scratch}/history").count() == 0


def test_whole_rows_are_shuffled_once(spark, landed):
    whole = history.record_history(spark.createDataFrame(landed, ARRIVAL_RECORD_SCHEMA))
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
