"""Physical plan properties: no Python per row, checked broadcasts, one scan where promised."""

from __future__ import annotations

import pytest

from starforge import jobs
from starforge.plans import dimensions, fact, warehouse
from starforge.sources.tables import arrivals

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "arrivals_decoded",
        "codebook_extract",
        "html_table_extract",
        "quarantine_invalid_records",
        "top_destinations",
        "age_distribution",
    ],
)
def test_no_python_operators(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_no_python_operators_in_stored_tables(spark, sf0001):
    tables = warehouse.build_dimensions(jobs._inputs(spark, sf0001))
    keys = [tables[name] for name in ("visa", "status_flag", "arrival_mode")]
    tables["fact"] = fact.build_fact(arrivals(spark, sf0001), *keys)
    for name, table in tables.items():
        assert not any(node in _plan(table) for node in PYTHON_NODES), name


def test_fact_broadcasts_small_dimensions_at_run_time(spark, sf0001):
    dims = [jobs.dim_visa, jobs.dim_status_flag, jobs.dim_arrival_mode]
    rows = fact.build_fact(arrivals(spark, sf0001), *[dim(spark, sf0001) for dim in dims])
    rows.collect()
    final = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in final


def test_calendar_reads_the_records_once(spark, sf0001):
    plan = _plan(dimensions.build_date(arrivals(spark, sf0001)))
    assert plan.count("FileScan parquet") == 1
    assert "Union" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.airline_share_by_port(spark, sf0001))
    assert "PushedFilters: [IsNotNull(i94port), IsNotNull(airline)]" in plan
    assert "ReadSchema: struct<cicid:double,i94port:string,airline:string>" in plan


@pytest.mark.parametrize("name", ["port_busiest_day", "airline_share_by_port"])
def test_both_distinct_counts_from_one_scan(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "Expand" in final


def test_trend_walks_months_without_join_or_window(spark, sf0001):
    df = jobs.arrival_trend(spark, sf0001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "Join" not in final and "Window" not in final
