"""Forecast, name alignment, the daily load and the warehouse checks."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans.climate import align_country_names
from starforge.plans.forecast import forecast_next_month
from starforge.sources.codebook import extract_codebook_entries
from starforge.streaming import jobs as streams
from starforge.streaming.landing import landing_stream
from tests.test_streaming import CODEBOOK, land, rec

EPOCH = dt.date(1960, 1, 1)


def _records(spark, counts_by_origin):
    rows, cicid = [], 0
    for origin, counts in counts_by_origin.items():
        for month_index, n in enumerate(counts):
            day = (dt.date(2016, 1 + month_index, 15) - EPOCH).days
            for _ in range(n):
                cicid += 1
                rows.append((float(cicid), float(origin), float(day)))
    return spark.createDataFrame(rows, "cicid double, i94res double, arrdate double")


def test_forecast_extends_a_linear_series_and_holds_out_the_last_month(spark):
    # Origin 100 grows by 3 a month, origin 200 shrinks by 2; origin 300 stops after one month.
    history = {100: [5, 8, 11, 14, 17, 20], 200: [12, 10, 8, 6, 4, 2], 300: [7]}
    got = {r.origin: r for r in forecast_next_month(_records(spark, history)).collect()}
    assert round(got["100"].forecast_arrivals, 6) == 23.0
    assert got["100"].forecast_month == dt.date(2016, 7, 1)
    assert round(got["200"].forecast_arrivals, 6) == 0.0
    assert got["300"].forecast_arrivals == 0.0 and got["300"].months_used == 6
    assert got["300"].forecast_month == got["100"].forecast_month
    # Held out: fitting on the first five months predicts the sixth.
    held = {k: v[:-1] for k, v in history.items() if len(v) > 1}
    fit = {r.origin: r.forecast_arrivals for r in forecast_next_month(_records(spark, held)).collect()}
    assert round(fit["100"], 6) == 20.0 and round(fit["200"], 6) == 2.0


def test_name_alignment_pairs_spellings(spark):
    # Invented country names in two spellings.
    labels = spark.createDataFrame(
        [("101", "NORTHLAND"), ("102", "INVALID: SOUTHLAND"), ("103", "WESTMARK (land arrivals)"), ("104", "EASTLAND")],
        "code string, label string",
    )
    names = spark.createDataFrame([("Northland",), ("SOUTHLAND ",), ("Westmark",), ("Nowhere Isles",)], "country string")
    got = {(r.temperature_country, r.origin_country_code, r.match) for r in align_country_names(labels, names).collect()}
    assert got == {
        ("Northland", "101", "exact"),
        ("SOUTHLAND ", "102", "core"),
        ("Westmark", "103", "core"),
        ("Nowhere Isles", None, None),
    }


def test_daily_load_is_replay_safe(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    entries = extract_codebook_entries(spark.createDataFrame([(1, CODEBOOK)], "codebook_id bigint, text string"))
    day = float((dt.date(2016, 1, 4) - EPOCH).days)
    land(landing, "f1", [rec(1, "f1", 5, visatype="WT", i94visa=2.0, arrdate=day, entdepa="G"), rec(2, "f1", 5, visatype="B2", i94visa=2.0)], 1)
    land(landing, "f2", [rec(3, "f2", 6, visatype="WT", i94visa=2.0, arrdate=day + 1), rec(1, "f2", 6, visatype="AA", i94visa=1.0)], 2)

    def run():
        stream = landing_stream(spark, landing, max_files_per_trigger=1)
        return {r.table_name: r.row_count for r in streams.incremental_refresh(spark, stream, entries, state).collect()}

    first = run()
    assert first["immigrant_application"] == 4
    assert first["visa"] == 3 and first["date"] == 2
    assert run() == first
    fact = spark.read.parquet(f"{state}/immigrant_application")
    visa = spark.read.parquet(f"{state}/visa")
    joined = fact.join(visa, "visa_id")
    assert joined.count() == 4
    ids = {r.visa_type: r.visa_id for r in visa.collect()}
    assert ids == {"B2": 1, "WT": 2, "AA": 3}


def test_duplicate_and_dangling_keys_against_pandas(spark, sf001):
    records = pd.read_parquet(f"{sf001}/arrival_records.parquet")
    dup = {(r.table_name, r.key_value): r.occurrences for r in jobs.check_unique(spark, sf001).collect()}
    ids = records.cicid.astype("int64").value_counts()
    want = {("immigrant_application", str(k)): int(v) for k, v in ids[ids > 1].items()}
    assert {k: v for k, v in dup.items() if k[0] == "immigrant_application"} == want
    fks = {(r.fk_column, r.missing_value): r.fact_rows for r in jobs.check_foreign_keys(spark, sf001).collect()}
    ports = set(jobs.dim_port(spark, sf001).toPandas().admission_port_code)
    bad = records[records.i94port.notna() & ~records.i94port.isin(ports)].i94port.value_counts()
    assert {k[1]: v for k, v in fks.items() if k[0] == "admission_port_code"} == {k: int(v) for k, v in bad.items()}
    states = set(jobs.dim_states(spark, sf001).toPandas().state_code)
    bad = records[records.i94addr.notna() & ~records.i94addr.isin(states)].i94addr.value_counts()
    assert {k[1]: v for k, v in fks.items() if k[0] == "arrival_state_code"} == {k: int(v) for k, v in bad.items()}
    assert not any(k[0] in ("visa_id", "status_flag_id", "arrival_mode_id") for k in fks)


def test_column_checks_cover_every_declaration(spark, sf0001):
    got = jobs.check_columns(spark, sf0001).collect()
    keys = {(r.table_name, r.column_name, r.check) for r in got}
    assert ("world_airports", "airport_name", "max_length") in keys
    assert ("demographic", "foreign_born", "not_null") in keys
    assert ("arrival_mode", "flight_number", "max_length") in keys
    assert all(r.violations >= 0 for r in got)
    assert {r.limit for r in got if r.check == "not_null"} == {None}
    fact = {(r.column_name, r.check): r.violations for r in got if r.table_name == "immigrant_application"}
    records = pd.read_parquet(f"{sf0001}/arrival_records.parquet")
    assert fact[("gender", "max_length")] == int((records.gender.dropna().str.len() > 1).sum())
    assert fact[("file_id", "not_null")] == 0
