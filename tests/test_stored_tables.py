"""Jobs keep their tables and stream state in the folders that the session names."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starforge import jobs
from starforge.operators.quality import QualityGateError
from starforge.plans import warehouse


@pytest.fixture()
def folders(spark, scratch):
    kinds = ("warehouse", "published", "state")
    for kind in kinds:
        spark.conf.set(f"spark.starforge.{kind}", f"{scratch}/{kind}")
    yield Path(scratch)
    for kind in kinds:
        spark.conf.unset(f"spark.starforge.{kind}")


TABLES = {
    "dim_temperature": "country_temperature_evolution",
    "dim_demographic": "demographic",
    "dim_airports": "world_airports",
    "dim_states": "us_states",
    "dim_visa": "visa",
    "dim_origin_country": "applicant_origin_country",
    "dim_status_flag": "status_flag",
    "dim_port": "admission_port",
    "dim_arrival_mode": "arrival_mode",
    "dim_date": "date",
    "fact_application": "immigrant_application",
}


@pytest.mark.parametrize("job", TABLES)
def test_each_table_is_stored_under_its_name(spark, sf0001, folders, job):
    rows = getattr(jobs, job)(spark, sf0001)
    stored = spark.read.parquet(f"{folders}/warehouse/warehouse/{TABLES[job]}")
    assert rows.count() == stored.count() > 0
    assert not list((folders / "warehouse/warehouse/_staging").glob("*"))


def test_an_empty_table_fails_by_name_and_leaves_the_stored_one(spark, scratch):
    rows = spark.createDataFrame([("Ohio", "OH")], "state string, state_code string")
    warehouse.store_table(spark, "us_states", rows, scratch)
    with pytest.raises(QualityGateError, match="us_states"):
        warehouse.store_table(spark, "us_states", rows.limit(0), scratch)
    assert spark.read.parquet(f"{scratch}/us_states").count() == 1


def test_checks_and_publishing_read_what_is_stored(spark, sf0001, folders, monkeypatch):
    built = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, sf0001).collect()}
    root = folders / "warehouse/warehouse"
    before = {p: p.stat().st_mtime_ns for p in root.rglob("*")}
    with monkeypatch.context() as only_stored:
        only_stored.setattr(warehouse, "stage_tables", None)
        assert all(r.passed for r in jobs.quality_gate(spark, sf0001).collect())
        assert jobs.check_row_counts(spark, sf0001).first().equal
        for check in (jobs.check_unique, jobs.check_foreign_keys, jobs.check_columns):
            check(spark, sf0001).collect()
        assert {r.table_name: r.row_count for r in jobs.publish_tables(spark, sf0001).collect()} == built
    assert {p: p.stat().st_mtime_ns for p in root.rglob("*")} == before


def test_a_stop_between_two_tables_is_noticed(spark, sf0001, scratch, monkeypatch):
    inputs, write = jobs._inputs(spark, sf0001), warehouse._write
    warehouse.build_warehouse(spark, inputs, scratch)
    assert warehouse.is_whole(spark, scratch)

    def stop_at_visa(df, path):
        if path == f"{scratch}/visa":
            raise KeyboardInterrupt
        write(df, path)

    with monkeypatch.context() as stopped:
        stopped.setattr(warehouse, "_write", stop_at_visa)
        with pytest.raises(KeyboardInterrupt):
            warehouse.build_warehouse(spark, inputs, scratch)
    with pytest.raises(FileNotFoundError, match="build_warehouse"):
        warehouse.read_warehouse(spark, scratch)
    warehouse.build_warehouse(spark, inputs, scratch)
    assert len(warehouse.read_warehouse(spark, scratch)) == 11
    warehouse.store_table(spark, "us_states", spark.createDataFrame([("Ohio", "OH")], "state string, state_code string"), scratch)
    assert not warehouse.is_whole(spark, scratch)


STREAMS = {
    "stream_upsert_latest": ("upsert", "versions/batch_id=0", "current/upto=7"),
    "incremental_dimension_keys": ("visa_keys", "visa/batch_id=0", "visa/batch_id=7"),
    "stream_dedup_records": ("dedup", "rows", "rows"),
    "stream_daily_port_counts": ("port_counts", "keys", "counts/upto=7"),
}


@pytest.mark.parametrize("job", STREAMS)
def test_streams_resume_and_pass_over_half_written_folders(spark, sf0001, folders, job):
    name, before, after = STREAMS[job]
    (folders / "state" / name / before / "_temporary").mkdir(parents=True)
    first = sorted(map(str, getattr(jobs, job)(spark, sf0001).collect()))
    (folders / "state" / name / after / "_temporary").mkdir(parents=True, exist_ok=True)
    batches = len(list((folders / "state" / name / "checkpoint/commits").glob("[0-9]*")))
    assert sorted(map(str, getattr(jobs, job)(spark, sf0001).collect())) == first != []
    assert len(list((folders / "state" / name / "checkpoint/commits").glob("[0-9]*"))) == batches


LANDED_TOGETHER = {
    "incremental_refresh": "refresh",
    "stream_dedup_records": "dedup",
    "port_month_ledger": "ledger",
    "incremental_dimension_keys": "visa_keys",
    "stream_daily_port_counts": "port_counts",
    "stream_upsert_latest": "upsert",
}


@pytest.mark.parametrize("job", LANDED_TOGETHER)
def test_files_that_landed_together_make_one_batch(spark, sf0001, folders, job):
    expected = sorted(map(str, getattr(jobs, job)(spark, sf0001).collect()))
    # The same records in three files, each with rows of every source file.
    several = folders / "several"
    (several / "arrival_records.parquet").mkdir(parents=True)
    (several / "codebook_texts.parquet").symlink_to(f"{sf0001}/codebook_texts.parquet")
    records = pq.read_table(f"{sf0001}/arrival_records.parquet")
    for part in range(3):
        pq.write_table(records.take(list(range(part, len(records), 3))), several / f"arrival_records.parquet/{part}.parquet")
    spark.conf.set("spark.starforge.state", f"{folders}/state-of-several")
    assert sorted(map(str, getattr(jobs, job)(spark, str(several)).collect())) == expected != []
    commits = folders / "state-of-several" / LANDED_TOGETHER[job] / "checkpoint/commits"
    assert len(list(commits.glob("[0-9]*"))) == 1
