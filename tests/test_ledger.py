"""Figures per port and month against a full recount after every landed file."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from starforge import jobs
from starforge.streaming.landing import landing_stream
from starforge.streaming.ledger import port_month_ledger
from tests.test_streaming import land, rec

EPOCH = dt.date(1960, 1, 1)


def recounts(records: list[dict]) -> list[tuple]:
    """``(file, port, month, arrivals, departed, stay_days)`` where a file changed a figure of the recount."""
    day = lambda v: None if v is None or v != v else EPOCH + dt.timedelta(int(v // 1))
    low = lambda v: (v is not None, v)
    latest, figures, out = {}, {}, []
    for file in sorted({r["source_file"] for r in records}):
        for r in records:
            if r["source_file"] == file:
                version = tuple(map(low, (r["ingested_at"], file, day(r["arrdate"]), day(r["depdate"]), r["i94port"])))
                latest[r["cicid"]] = max(latest.get(r["cicid"], version), version)
        now = dict.fromkeys(figures, (0, 0, 0))
        for *_, (_, arrival), (_, departure), (_, port) in latest.values():
            if arrival and port:
                key = (port, arrival.replace(day=1))
                stay = (departure - arrival).days if departure and departure >= arrival else None
                a, d, s = now.get(key, (0, 0, 0))
                now[key] = (a + 1, d + (stay is not None), s + (stay or 0))
        out += [(file, *key, *now[key]) for key in now if now[key] != figures.get(key, (0, 0, 0))]
        figures = now
    return out


def test_every_file_leaves_the_figures_of_a_recount(spark, sf0001):
    records = pd.read_parquet(f"{sf0001}/arrival_records.parquet").astype(object)
    records = records.where(records.notna(), None).to_dict("records")
    got = [tuple(r) for r in jobs.port_month_ledger(spark, sf0001).collect()]
    assert sorted(got) == sorted(recounts(records))


def test_files_that_land_one_by_one_and_again(spark, scratch):
    day = float((dt.date(2016, 1, 30) - EPOCH).days)
    files = {
        "f1": [rec(1, "f1", 5, arrdate=day, i94port="AA"), rec(2, "f1", 5, arrdate=day, i94port="AA", depdate=day + 3)],
        "f2": [rec(1, "f2", 6, arrdate=day + 2, i94port="AA", depdate=day + 2), rec(3, "f2", 6, arrdate=day, i94port=None)],
        "f3": [rec(2, "f3", 4, arrdate=day, i94port="BB"), rec(3, "f3", 7, arrdate=day, i94port="BB", depdate=day - 1)],
    }
    run = lambda: sorted(tuple(r) for r in port_month_ledger(spark, landing_stream(spark, f"{scratch}/landing", 1), f"{scratch}/state").collect())
    jan, feb = dt.date(2016, 1, 1), dt.date(2016, 2, 1)
    expected = [("f1", "AA", jan, 2, 1, 3), ("f2", "AA", feb, 1, 1, 0), ("f2", "AA", jan, 1, 1, 3), ("f3", "BB", jan, 1, 0, 0)]
    for number, (name, rows) in enumerate(files.items(), 1):
        land(f"{scratch}/landing", name, rows, number)
        assert run() == sorted(r for r in expected if r[0] <= name)
    land(f"{scratch}/landing", "f2-again", files["f2"], 9)
    assert run() == sorted(expected)
