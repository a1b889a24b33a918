"""Repeated record ids: what counts as another version, and what is shuffled to tell."""

from __future__ import annotations

import datetime as dt

from starforge.plans.records import repeated_records
from starforge.sources.tables import ARRIVAL_RECORD_SCHEMA

LANDED = dt.datetime(2016, 3, 1, tzinfo=dt.timezone.utc)


def row(cicid: float, **values) -> tuple:
    whole = dict.fromkeys(ARRIVAL_RECORD_SCHEMA.names) | {"cicid": cicid, "source_file": "f", "ingested_at": LANDED} | values
    return tuple(whole.values())


def test_rows_with_the_same_text_in_another_column_are_versions(spark):
    rows = [row(1.0, visapost="A"), row(1.0, occup="A"), row(1.0, occup="A"), row(2.0), row(2.0), row(3.0)]
    repeats = repeated_records(spark.createDataFrame(rows, ARRIVAL_RECORD_SCHEMA))
    assert sorted((r.cicid, r.landed_rows, r.versions) for r in repeats.collect()) == [(1.0, 3, 2), (2.0, 2, 1)]


def test_whole_rows_are_not_shuffled(spark):
    repeats = repeated_records(spark.createDataFrame([row(1.0)], ARRIVAL_RECORD_SCHEMA))
    plan = repeats._jdf.queryExecution().executedPlan().toString().splitlines()
    keys = [line for line in plan if "Aggregate(keys=" in line]
    assert keys and not any("i94port" in line for line in keys)
