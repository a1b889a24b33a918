"""The whole warehouse run: build, check, store and publish eleven tables.

``build_warehouse`` runs as one Spark application over shared inputs:

1. The ten dimensions are built and staged as Parquet in a run folder
   (``<output>/_staging/<run>``).  Staging cuts lineage, so every later step
   reads each dimension once from storage instead of recomputing it, and the
   fact's ids come from stored dimensions.
2. The fact is built from the staged visa, status-flag and arrival-mode
   tables (whose row counts are known, so broadcasting them is checked) and
   staged too.
3. The quality gate runs over all eleven staged tables; if any check fails
   the run stops and no published table has been touched.
4. Each staged table replaces ``<output>/<table>`` whole, dimensions first,
   and the run's staging folder is removed.  ``<output>/_build`` says whether the
   tables are whole: while some are replaced and others not yet, and after a stop
   in between, ``read_warehouse`` refuses to read them together.

Ids depend only on the input, so a rerun over the same input writes identical
tables, and a rerun after a stop simply rebuilds everything.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.quality import enforce_quality_gate, report_from_checks, table_checks
from starforge.plans import dimensions, fact
from starforge.session import path_exists, remove_run_folder
from starforge.sources.code_lists import DEFAULT_PAGES, CodeListPages
from starforge.sources.codebook import current_entries

# Published tables, dimensions before the fact.
DIMENSION_TABLES = (
    "country_temperature_evolution",
    "demographic",
    "world_airports",
    "us_states",
    "visa",
    "applicant_origin_country",
    "status_flag",
    "admission_port",
    "arrival_mode",
    "date",
)
FACT_TABLE = "immigrant_application"
WAREHOUSE_TABLES = DIMENSION_TABLES + (FACT_TABLE,)


@dataclass
class RawInputs:
    """The six raw inputs of a warehouse run."""

    arrival_records: DataFrame
    city_temperatures: DataFrame
    city_demographics: DataFrame
    airport_codes: DataFrame
    codebook_texts: DataFrame
    code_pages: DataFrame


def build_dimensions(inputs: RawInputs, sources: CodeListPages = DEFAULT_PAGES) -> dict[str, DataFrame]:
    """The ten dimensions by table name.

    The four dimensions observed in the records (visa, status flags, arrival
    modes, dates) come from one pass over them.
    """
    entries = current_entries(inputs.codebook_texts)
    observed = dimensions.build_observed_dimensions(inputs.arrival_records, entries)
    return {
        "country_temperature_evolution": dimensions.build_temperature(inputs.city_temperatures),
        "demographic": dimensions.build_demographic(inputs.city_demographics),
        "world_airports": dimensions.build_airports(inputs.airport_codes, inputs.code_pages, sources),
        "us_states": dimensions.build_states(inputs.code_pages, sources),
        "visa": observed["visa"],
        "applicant_origin_country": dimensions.build_origin_country(entries),
        "status_flag": observed["status_flag"],
        "admission_port": dimensions.build_port(entries),
        "arrival_mode": observed["arrival_mode"],
        "date": observed["date"],
    }


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    _write(df, path)
    return spark.read.parquet(path)


def stage_tables(
    spark: SparkSession, inputs: RawInputs, folder: str, sources: CodeListPages = DEFAULT_PAGES
) -> dict[str, DataFrame]:
    """All eleven tables, stored below ``folder``; the fact takes its ids from the stored dimensions."""
    staged = {
        name: _stage(spark, df, f"{folder}/{name}") for name, df in build_dimensions(inputs, sources).items()
    }
    fact_rows = fact.build_fact(
        inputs.arrival_records, staged["visa"], staged["status_flag"], staged["arrival_mode"]
    )
    return staged | {FACT_TABLE: _stage(spark, fact_rows, f"{folder}/{FACT_TABLE}")}


def _mark_whole(spark: SparkSession, root: str, whole: bool) -> None:
    _write(spark.createDataFrame([(whole,)], "whole boolean").coalesce(1), f"{root}/_build")


def is_whole(spark: SparkSession, warehouse_dir: str) -> bool:
    """Whether all eleven tables are stored and come from one build."""
    state = f"{warehouse_dir.rstrip('/')}/_build"
    # Spark writes _SUCCESS last, so a state half written does not count.
    return path_exists(spark, f"{state}/_SUCCESS") and spark.read.schema("whole boolean").parquet(state).first().whole


def store_table(spark: SparkSession, name: str, df: DataFrame, output_dir: str) -> DataFrame:
    """Stage ``df``, check it, replace ``<output_dir>/<name>`` by it and return the stored table.

    Raises ``QualityGateError``, with the published table untouched, when it fails a check.
    The tables of an earlier build no longer count as whole, since one is newer than the rest.
    """
    root = output_dir.rstrip("/")
    staging = f"{root}/_staging/{uuid.uuid4().hex}"
    try:
        staged = _stage(spark, df, f"{staging}/{name}")
        checks = table_checks({name: staged}).collect()
        enforce_quality_gate(report_from_checks(spark.createDataFrame(checks)))
        if is_whole(spark, root):
            _mark_whole(spark, root, False)
        return _stage(spark, staged, f"{root}/{name}")
    finally:
        remove_run_folder(spark, staging)


def _row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` of several tables in one job."""
    parts = [
        df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def build_warehouse(
    spark: SparkSession,
    inputs: RawInputs,
    output_dir: str,
    sources: CodeListPages = DEFAULT_PAGES,
) -> DataFrame:
    """Build, gate and publish the warehouse under ``output_dir``.

    Returns ``(table_name, row_count)`` for the eleven published tables.
    Raises ``QualityGateError`` before publishing when any table fails.
    """
    root = output_dir.rstrip("/")
    staging = f"{root}/_staging/{uuid.uuid4().hex}"
    try:
        staged = stage_tables(spark, inputs, staging, sources)
        checks = table_checks(staged).collect()
        enforce_quality_gate(report_from_checks(spark.createDataFrame(checks)))
        rows = {r["table_name"]: r["rows"] for r in checks}
        _mark_whole(spark, root, False)
        for name in WAREHOUSE_TABLES:
            _write(staged[name], f"{root}/{name}")
        _mark_whole(spark, root, True)
    finally:
        # Made by this run under a fresh name, and of no use after it.
        remove_run_folder(spark, staging)
    return spark.createDataFrame(
        [(name, rows[name]) for name in WAREHOUSE_TABLES], "table_name string, row_count bigint"
    )


def read_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The stored warehouse tables by name; fails unless they are whole and from one build."""
    root = warehouse_dir.rstrip("/")
    if not is_whole(spark, root):
        raise FileNotFoundError(f"No whole warehouse in {root}: run build_warehouse (again)")
    return {name: spark.read.parquet(f"{root}/{name}") for name in WAREHOUSE_TABLES}


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], target: str
) -> DataFrame:
    """Copy each table to ``<target>/<table_name>`` as Parquet, replacing it.

    The folder is overwritten whole, so a rerun leaves no stale or doubled
    files; other folders under ``target`` are not touched.  ``target`` may be
    any Hadoop file system address (``file:``, ``hdfs:``, ``s3a:``).  Returns
    ``(table_name, row_count)`` counted from what is readable at the target.
    """
    root = target.rstrip("/")
    for name, df in tables.items():
        _write(df, f"{root}/{name}")
    return _row_counts({name: spark.read.parquet(f"{root}/{name}") for name in tables})


def write_partitioned_temperature(
    spark: SparkSession, temperature: DataFrame, path: str
) -> DataFrame:
    """Store country_temperature_evolution partitioned by country; read it back.

    One folder per country (``country_key``, the country's name) lets readers prune by country.
    The country stays a column too, since a folder name can't hold an empty one.  Rows are range
    partitioned by (country, year, month) first: a country holding a large
    share of the rows spreads over several tasks, small countries share one,
    so files stay few and no task holds a hot country alone.  Returns the
    stored table as read back.
    """
    ranged = temperature.repartitionByRange("country", "year", "month")
    keyed = ranged.withColumn("country_key", F.when(F.col("country") == "", "(none)").otherwise(F.col("country")))
    keyed.write.mode("overwrite").partitionBy("country_key").parquet(path)
    return spark.read.schema(temperature.schema).parquet(path).select(*temperature.columns)


def rows_per_country(stored: DataFrame) -> DataFrame:
    """``(country, row_count)`` of a stored partitioned temperature table."""
    return stored.groupBy("country").agg(F.count("*").alias("row_count"))
