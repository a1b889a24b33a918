"""CSV extracts of temperatures, demographics and airports, as their publishers deliver them.

Each publisher has its own separator and headers, and may change the order of its columns or
deliver a table in several files.  ``stage_extracts`` finds the columns by their headers and
stores the tables under the names that the warehouse builders read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.files import read_delimited
from starforge.sources.tables import read_table, table_path


class Layout(NamedTuple):
    """How an extract is written: its separator and, in the table's order, the header of each column."""

    separator: str
    headers: Mapping[str, str]


def _same(*columns: str) -> dict[str, str]:
    return {c: c for c in columns}


LAYOUTS = {
    "city_demographics": Layout(
        ";",
        {
            "city": "City",
            "state": "State",
            "median_age": "Median Age",
            "male_population": "Male Population",
            "female_population": "Female Population",
            "total_population": "Total Population",
            "number_of_veterans": "Number of Veterans",
            "foreign_born": "Foreign-born",
            "average_household_size": "Average Household Size",
            "state_code": "State Code",
            "race": "Race",
            "race_count": "Count",
        },
    ),
    "city_temperatures": Layout(
        ",",
        _same("dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country", "Latitude", "Longitude"),
    ),
    "airport_codes": Layout(
        ",",
        _same(
            "ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region", "municipality",
            "gps_code", "iata_code", "local_code", "coordinates",
        ),
    ),
}


def read_extract(spark: SparkSession, paths: str | Iterable[str], layout: Layout) -> DataFrame:
    """The records of the extracts at ``paths`` with the columns of ``layout``, all strings.

    Every path is one delivery, a file or a folder of files with the same header.  Empty
    fields are NULL; everything else stays as written.  Further columns are ignored, a missing
    one raises ``ValueError``.
    """
    table = None
    for path in [paths] if isinstance(paths, str) else paths:
        records = read_delimited(spark, path, sep=layout.separator)
        missing = [h for h in layout.headers.values() if h not in records.columns]
        if missing:
            raise ValueError(f"{path} has no column {', '.join(missing)}")
        part = records.select(*[F.col(f"`{header}`").alias(name) for name, header in layout.headers.items()])
        table = part if table is None else table.unionByName(part)
    if table is None:
        raise ValueError("no extract given")
    return table


def stage_extracts(spark: SparkSession, extracts: Mapping[str, str | Iterable[str]], folder: str) -> dict[str, DataFrame]:
    """Store the extracts of each table in ``folder`` and return the stored tables.

    ``extracts`` maps names of ``LAYOUTS`` to paths.  The builders read the tables from ``folder`` as from
    any folder of raw tables.  A table that is there already is not replaced but raises an error.
    """
    for name, paths in extracts.items():
        read_extract(spark, paths, LAYOUTS[name]).write.parquet(table_path(folder, name))
    return {name: read_table(spark, folder, name) for name in extracts}


def staged_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, values)``: every row of ``tables`` as the list of its texts, to compare it with its source."""
    rows = None
    for name, table in tables.items():
        part = table.select(F.lit(name).alias("table_name"), F.array(*[F.col(c) for c in table.columns]).alias("values"))
        rows = part if rows is None else rows.unionByName(part)
    return rows
