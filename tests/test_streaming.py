"""Streaming loads over small landed files written by the tests.

Landed files hold only some record columns; the declared schema fills the
rest with NULLs.  File modification times follow the file names, so the
file source takes them in landing order.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starforge.sources.codebook import extract_codebook_entries
from starforge.streaming import jobs as streams
from starforge.streaming.landing import landing_stream

UTC = dt.timezone.utc
CODEBOOK = "/* I94VISA - categories:\n   1 = Business\n   2 = Pleasure\n*/\n"


def land(folder: str, name: str, rows: list[dict], order: int) -> None:
    """Write one landed file of ``rows``; ``order`` sets its landing time."""
    os.makedirs(folder, exist_ok=True)
    columns = sorted({k for r in rows for k in r})
    types = {
        "cicid": pa.float64(), "i94visa": pa.float64(), "arrdate": pa.float64(), "depdate": pa.float64(),
        "ingested_at": pa.timestamp("us", tz="UTC"),
    }
    arrays = {c: pa.array([r.get(c) for r in rows], type=types.get(c, pa.string())) for c in columns}
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pa.table(arrays), path)
    stamp = 1_600_000_000 + order * 60
    os.utime(path, (stamp, stamp))


def rec(cicid, source, day, **kw):
    row = {
        "cicid": float(cicid),
        "source_file": source,
        "ingested_at": dt.datetime(2016, 1, day, 12, tzinfo=UTC),
    }
    row.update(kw)
    return row


def entries(spark):
    return extract_codebook_entries(
        spark.createDataFrame([(1, CODEBOOK)], "codebook_id bigint, text string")
    )


def test_visa_keys_file_by_file_with_restart_and_replay(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    land(landing, "f1", [rec(1, "f1", 1, visatype="WT", i94visa=2.0), rec(2, "f1", 1, visatype="B2", i94visa=2.0)], 1)
    land(landing, "f2", [rec(3, "f2", 2, visatype="AA", i94visa=1.0), rec(4, "f2", 2, visatype="WT", i94visa=2.0)], 2)

    def run():
        stream = landing_stream(spark, landing, max_files_per_trigger=1)
        return streams.incremental_visa_keys(spark, stream, entries(spark), state)

    first = {(r["visa_type"], r["visa_id"], r["first_file"]) for r in run().collect()}
    assert first == {("B2", 1, "f1"), ("WT", 2, "f1"), ("AA", 3, "f2")}

    land(landing, "f3", [rec(5, "f3", 3, visatype="AB", i94visa=9.0), rec(6, "f3", 3, visatype="AA", i94visa=1.0)], 3)
    again = run()
    rows = {(r["visa_type"], r["visa_category_code"], r["visa_category"], r["visa_id"]) for r in again.collect()}
    assert rows == {
        ("B2", "2", "Pleasure", 1),
        ("WT", "2", "Pleasure", 2),
        ("AA", "1", "Business", 3),
        ("AB", "9", "9", 4),
    }
    # Nothing new landed: a further run adds nothing.
    assert run().count() == 4


def test_dedup_keeps_each_distinct_row_once(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    a = rec(1, "f1", 1, i94port="AAA")
    b = rec(1, "f2", 5, i94port="AAA", entdepd="O")
    land(landing, "f1", [a, a, rec(2, "f1", 1)], 1)
    land(landing, "f2", [a, b], 2)
    stream = landing_stream(spark, landing, max_files_per_trigger=1)
    out = streams.dedup_records(spark, stream, state)
    assert out.count() == 3
    assert out.where(F.col("cicid") == 1.0).count() == 2


def test_upsert_takes_latest_version_whatever_the_batch_order(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    # The later version lands in the earlier file.
    land(landing, "f1", [rec(1, "f1", 9, i94port="NEW")], 1)
    land(landing, "f2", [rec(1, "f2", 2, i94port="OLD"), rec(2, "f2", 2, i94port="X")], 2)
    stream = landing_stream(spark, landing, max_files_per_trigger=1)
    out = {r["cicid"]: r["i94port"] for r in streams.upsert_latest(spark, stream, state).collect()}
    assert out == {1.0: "NEW", 2.0: "X"}
    # A later landing merges into the compacted snapshot; an older version loses.
    land(landing, "f3", [rec(2, "f3", 20, i94port="Y"), rec(1, "f3", 3, i94port="OLDER")], 3)
    stream = landing_stream(spark, landing, max_files_per_trigger=1)
    out = {r["cicid"]: r["i94port"] for r in streams.upsert_latest(spark, stream, state).collect()}
    assert out == {1.0: "NEW", 2.0: "Y"}
    assert len(os.listdir(f"{state}/current")) == 2


def test_daily_port_counts_drop_late_rows(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    day = (dt.date(2016, 1, 1) - dt.date(1960, 1, 1)).days
    land(
        landing,
        "f1",
        [
            rec(1, "f1", 2, i94port="P", arrdate=float(day)),
            rec(1, "f1", 3, i94port="P", arrdate=float(day)),
            rec(2, "f1", 30, i94port="P", arrdate=float(day)),
            rec(3, "f1", 2, i94port=None, arrdate=float(day)),
        ],
        1,
    )
    late = rec(4, "f2", 1, i94port="P", arrdate=float(day))
    late["ingested_at"] = dt.datetime(2016, 2, 1, 0, 0, 1, tzinfo=UTC)
    on_time = rec(5, "f2", 1, i94port="P", arrdate=float(day))
    on_time["ingested_at"] = dt.datetime(2016, 1, 31, 0, 0, 0, tzinfo=UTC)
    land(landing, "f2", [late, on_time], 2)
    stream = landing_stream(spark, landing, max_files_per_trigger=1)
    counts, too_late = streams.daily_port_counts(spark, stream, state)
    assert [tuple(r) for r in counts.collect()] == [(dt.date(2016, 1, 1), "P", 3)]
    assert [tuple(r) for r in too_late.collect()] == [(dt.date(2016, 1, 1), "P", 1)]
    # A later file: a replay of cicid 1 adds nothing, a new month is counted.
    feb = float((dt.date(2016, 2, 3) - dt.date(1960, 1, 1)).days)
    land(landing, "f3", [rec(1, "f3", 4, i94port="P", arrdate=float(day)), rec(9, "f3", 5, i94port="Q", arrdate=feb)], 3)
    counts, _ = streams.daily_port_counts(spark, landing_stream(spark, landing, max_files_per_trigger=1), state)
    assert sorted(tuple(r) for r in counts.collect()) == [
        (dt.date(2016, 1, 1), "P", 3),
        (dt.date(2016, 2, 3), "Q", 1),
    ]


def test_a_batch_of_daily_port_counts_stores_one_file_a_month_and_task(spark, scratch):
    day = float((dt.date(2016, 1, 1) - dt.date(1960, 1, 1)).days)
    rows = [rec(i % 20, "f1", 2 + i // 20, i94port="P", arrdate=day) for i in range(40)]
    land(f"{scratch}/landing", "f1", rows, 1)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        counts, _ = streams.daily_port_counts(spark, landing_stream(spark, f"{scratch}/landing"), f"{scratch}/state")
        assert [tuple(r) for r in counts.collect()] == [(dt.date(2016, 1, 1), "P", 20)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    stored = os.listdir(f"{scratch}/state/keys/arrival_month=2016-01/batch_id=0")
    assert len([f for f in stored if f.endswith(".parquet")]) == 1


def test_landing_lateness(spark):
    day = (dt.date(2016, 1, 1) - dt.date(1960, 1, 1)).days
    df = spark.createDataFrame(
        [("f", dt.datetime(2016, 1, 9, 23, tzinfo=UTC), float(day)), ("f", dt.datetime(2016, 1, 2, tzinfo=UTC), None)],
        "source_file string, ingested_at timestamp, arrdate double",
    )
    assert [tuple(r) for r in streams.landing_lateness(df).collect()] == [("f", 2, 1, 8)]


def test_restart_after_a_failed_batch_applies_nothing_twice(spark, scratch, monkeypatch):
    landing = f"{scratch}/landing"
    day = float((dt.date(2016, 1, 1) - dt.date(1960, 1, 1)).days)
    for i in range(4):
        land(landing, f"f{i}", [rec(10 * i + j, f"f{i}", 2 + i, i94port="P", arrdate=day) for j in range(3)], i)

    clean, _ = streams.daily_port_counts(
        spark, landing_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/clean"
    )
    expected = sorted(tuple(r) for r in clean.collect())

    # The third batch fails once, after the first two were committed.
    real = streams.sas_date
    calls = {"n": 0}

    def failing(c):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("stopped for the test")
        return real(c)

    monkeypatch.setattr(streams, "sas_date", failing)
    state = f"{scratch}/restarted"
    try:
        streams.daily_port_counts(spark, landing_stream(spark, landing, max_files_per_trigger=1), state)
    except Exception:
        pass
    monkeypatch.setattr(streams, "sas_date", real)
    counts, _ = streams.daily_port_counts(
        spark, landing_stream(spark, landing, max_files_per_trigger=1), state
    )
    assert sorted(tuple(r) for r in counts.collect()) == expected == [(dt.date(2016, 1, 1), "P", 12)]
    batches = sorted(
        b for m in os.listdir(f"{state}/keys") if m.startswith("arrival_month=")
        for b in os.listdir(f"{state}/keys/{m}") if b.startswith("batch_id=")
    )
    assert batches == [f"batch_id={i}" for i in range(4)]


def test_replayed_batches_add_nothing(spark, scratch):
    landing = f"{scratch}/landing"
    a = rec(1, "f1", 1, i94port="AAA")
    land(landing, "f1", [a, a, rec(2, "f1", 1)], 1)
    land(landing, "f2", [rec(3, "f2", 2), rec(1, "f2", 3, i94port="BBB")], 2)
    for job, state in ((streams.dedup_records, f"{scratch}/dedup"), (streams.upsert_latest, f"{scratch}/upsert")):
        first = sorted(map(tuple, job(spark, landing_stream(spark, landing, max_files_per_trigger=1), state).collect()))
        # Forget that the last batch was committed: the restart replays it.
        commits = f"{state}/checkpoint/commits"
        last = max(int(n) for n in os.listdir(commits) if n.isdigit())
        for name in (f"{last}", f".{last}.crc"):
            if os.path.exists(f"{commits}/{name}"):
                os.remove(f"{commits}/{name}")
        again = sorted(map(tuple, job(spark, landing_stream(spark, landing, max_files_per_trigger=1), state).collect()))
        assert again == first
    assert len(first) == 3


def test_visa_keys_do_not_depend_on_how_files_are_batched(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, "f1", [rec(1, "f1", 1, visatype="WT", i94visa=2.0), rec(2, "f1", 1, visatype="ZZ", i94visa=None)], 1)
    land(landing, "f2", [rec(3, "f2", 2, visatype="AA", i94visa=1.0), rec(4, "f2", 2, visatype="WT", i94visa=2.0)], 2)
    land(landing, "f3", [rec(5, "f3", 3, visatype=None, visapost="X", i94visa=3.0), rec(6, "f3", 3, visatype="AB", i94visa=2.0)], 3)
    one_per_batch = streams.incremental_visa_keys(
        spark, landing_stream(spark, landing, max_files_per_trigger=1), entries(spark), f"{scratch}/a"
    )
    all_at_once = streams.incremental_visa_keys(
        spark, landing_stream(spark, landing), entries(spark), f"{scratch}/b"
    )
    assert sorted(map(tuple, one_per_batch.collect()), key=repr) == sorted(map(tuple, all_at_once.collect()), key=repr)
    ids = {(r.visa_type, r.visa_issuer): r.visa_id for r in all_at_once.collect()}
    assert ids == {("WT", None): 1, ("ZZ", None): 2, ("AA", None): 3, (None, "X"): 4, ("AB", None): 5}
